-- Trips per one-hour band of minute-boundary durations, truncated toward zero.
WITH m AS (
  SELECT datediff('minute', date_trunc('minute', lpep_pickup_datetime), date_trunc('minute', lpep_dropoff_datetime)) AS minutes
  FROM trips
)
SELECT CAST(trunc(minutes / 60.0) AS BIGINT) AS from_hour, CAST(trunc(minutes / 60.0) AS BIGINT) + 1 AS to_hour,
       count(*) AS number_of_trips
FROM m GROUP BY 1
