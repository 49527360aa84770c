-- Zone ids and borough names that occur in more than one lookup row.
SELECT 'location_id' AS "check", CAST(location_id AS VARCHAR) AS value, count(*) AS row_count
FROM zones GROUP BY location_id HAVING count(*) > 1
UNION ALL
SELECT 'borough', borough, count(*) FROM zones WHERE borough IS NOT NULL GROUP BY borough HAVING count(*) > 1
