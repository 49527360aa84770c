-- The table as of 2025-12-08 02:30 (version 2).
WITH v0 AS (
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn
    FROM results) WHERE rn = 1
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS k FROM kept
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps,
       time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, file_date
FROM latest WHERE k = 1

), v1 AS (
  SELECT * REPLACE (CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points) FROM v0
), v2 AS (
  SELECT * FROM v1 WHERE NOT coalesce(position > 10, false)
), v3 AS (
  SELECT * FROM v2 UNION ALL SELECT * FROM v1 WHERE result_id NOT IN (SELECT result_id FROM v2)
)
SELECT result_id, race_id, driver_id, position, points FROM v2
