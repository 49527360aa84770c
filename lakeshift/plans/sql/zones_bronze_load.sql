-- Accepted zone rows: every width within its declared limit, id fits SMALLINT.
SELECT CAST(location_id AS SMALLINT) AS location_id, borough, zone, service_zone FROM zones
WHERE (location_id IS NULL OR location_id BETWEEN -32768 AND 32767)
  AND (borough IS NULL OR length(borough) <= 15)
  AND (zone IS NULL OR length(zone) <= 50)
  AND (service_zone IS NULL OR length(service_zone) <= 15)
