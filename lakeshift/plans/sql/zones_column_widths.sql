-- Each lookup column's Spark type name and longest value without trailing spaces.
SELECT 'location_id' AS column_name, 'int' AS data_type, CAST(max(length(rtrim(CAST(location_id AS VARCHAR)))) AS INTEGER) AS max_length FROM zones
UNION ALL SELECT 'borough', 'string', CAST(max(length(rtrim(borough))) AS INTEGER) FROM zones
UNION ALL SELECT 'zone', 'string', CAST(max(length(rtrim(zone))) AS INTEGER) FROM zones
UNION ALL SELECT 'service_zone', 'string', CAST(max(length(rtrim(service_zone))) AS INTEGER) FROM zones
