-- Season team standings over the final race results.
WITH rr AS (
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn
    FROM results) WHERE rn = 1
), per_drop AS (
  SELECT k.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
         try_strptime(CAST(ra.date AS VARCHAR) || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') AS race_date,
         c.location AS circuit_location,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, co.name AS team,
         k.grid, k.fastestLap AS fastest_lap, k.time AS race_time, k.points, k.position, k.file_date
  FROM kept k
  JOIN races ra ON k.raceId = ra.raceId
  JOIN circuits c ON ra.circuitId = c.circuitId
  JOIN drivers d ON k.driverId = d.driverId
  JOIN constructors co ON k.constructorId = co.constructorId
), named AS (SELECT * FROM per_drop WHERE driver_name IS NOT NULL)
SELECT race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number,
       driver_nationality, team, grid, fastest_lap, race_time, points, position, file_date
FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_name ORDER BY file_date DESC) AS k FROM named)
WHERE k = 1

)
SELECT race_year, team,
       CAST(coalesce(sum(points), 0) AS DOUBLE) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY coalesce(sum(points), 0) DESC,
                         count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
FROM rr GROUP BY race_year, team
