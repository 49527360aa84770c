-- Derived text and date fields of every driver.
WITH d AS (SELECT driverId, driverRef, code, name.forename || ' ' || name.surname AS name, dob FROM drivers)
SELECT driverId AS driver_id, driverRef || '-' || code AS new_driver_ref,
       CASE WHEN len(string_split(name, ' ')) >= 1 THEN string_split(name, ' ')[1] END AS forename,
       CASE WHEN len(string_split(name, ' ')) >= 2 THEN string_split(name, ' ')[2] END AS surname,
       strftime(dob, '%d-%m-%Y') AS dob_text, CAST(dob + INTERVAL 1 DAY AS DATE) AS next_day,
       upper(name) AS name_upper
FROM d
