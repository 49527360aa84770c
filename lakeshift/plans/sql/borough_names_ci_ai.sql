-- Borough classes ignoring case and accents.
SELECT strip_accents(lower(borough)) AS borough_key, count(*) AS zone_count, count(DISTINCT borough) AS spellings
FROM zones WHERE borough IS NOT NULL GROUP BY 1
