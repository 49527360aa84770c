-- Processed results after every drop: within a drop one row per (race, driver)
-- with the smallest result id; across drops the last drop carrying a
-- (result_id, race_id) key wins.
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
