-- Drivers ranked youngest first within their nationality.
SELECT driverId AS driver_id, nationality, name.forename || ' ' || name.surname AS name, dob,
       CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
FROM drivers
