-- Rescored results after every drop (audit times left out): each drop's
-- deduplicated top-ten results joined to driver, team and race; a later
-- drop updates position, points and calculated points of a known
-- (driver_id, race_id) pair, names and season stay from the first insert.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn
    FROM results) WHERE rn = 1
), per_drop AS (
  SELECT ra.year AS race_year, co.name AS team_name, k.driverId AS driver_id,
         d.name.forename || ' ' || d.name.surname AS driver_name, k.raceId AS race_id,
         k.position, k.points, CAST(11 - k.position AS INTEGER) AS calculated_points, k.file_date
  FROM kept k
  JOIN drivers d ON k.driverId = d.driverId
  JOIN constructors co ON k.constructorId = co.constructorId
  JOIN races ra ON k.raceId = ra.raceId
  WHERE k.position <= 10
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) AS last_k,
            row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) AS first_k
  FROM per_drop
)
SELECT f.race_year, f.team_name, l.driver_id, f.driver_name, l.race_id, l.position, l.points, l.calculated_points
FROM ordered l JOIN ordered f ON l.driver_id = f.driver_id AND l.race_id = f.race_id
WHERE l.last_k = 1 AND f.first_k = 1
