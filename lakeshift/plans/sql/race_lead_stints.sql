WITH l AS (
  SELECT * FROM lap_times
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC, position NULLS LAST) = 1
), lead AS (SELECT raceId, lap, min(driverId) AS driverId FROM l WHERE position = 1 GROUP BY ALL),
-- within a run of one driver, lap minus the driver's running number stays the same
runs AS (SELECT *, lap - row_number() OVER (PARTITION BY raceId, driverId ORDER BY lap) AS run FROM lead),
stints AS (
  SELECT raceId, driverId, min(lap) AS first_lap, max(lap) AS last_lap FROM runs GROUP BY raceId, driverId, run
)
SELECT raceId AS race_id, row_number() OVER (PARTITION BY raceId ORDER BY first_lap) AS stint, driverId AS driver_id,
       first_lap, last_lap, last_lap - first_lap + 1 AS laps
FROM stints
