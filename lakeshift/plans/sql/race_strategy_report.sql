WITH l AS (
  SELECT * FROM lap_times QUALIFY row_number() OVER (
    PARTITION BY raceId, driverId, lap ORDER BY file_date DESC, milliseconds NULLS LAST, position NULLS LAST) = 1
), p AS (
  SELECT * FROM pit_stops QUALIFY row_number() OVER (
    PARTITION BY raceId, driverId, stop ORDER BY file_date DESC, milliseconds NULLS LAST, lap NULLS LAST) = 1
), q AS (
  SELECT * FROM qualifying QUALIFY row_number() OVER (
    PARTITION BY raceId, driverId ORDER BY file_date DESC, position NULLS LAST) = 1
), pits AS (SELECT raceId, driverId, count(*) AS stops, sum(milliseconds) AS pit_ms FROM p GROUP BY ALL),
pace AS (
  SELECT raceId, driverId, count(*) AS laps, min(milliseconds) AS fastest,
         avg(milliseconds) FILTER (WHERE (raceId, driverId, lap) NOT IN (SELECT (raceId, driverId, lap) FROM p WHERE lap IS NOT NULL)) AS clear,
         arg_max_null(position, lap) AS last_position
  FROM l GROUP BY ALL
)
SELECT raceId AS race_id, driverId AS driver_id, laps, fastest AS fastest_lap_ms, clear AS clear_lap_ms,
       coalesce(stops, 0) AS stops, pit_ms, q.position AS qualified, last_position, q.position - last_position AS places_won
FROM pace LEFT JOIN pits USING (raceId, driverId) LEFT JOIN q USING (raceId, driverId)
