-- Cabs that leave and arrive per zone and day.
WITH t AS (SELECT * FROM trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
ends AS (
  SELECT PULocationID AS location_id, CAST(lpep_pickup_datetime AS DATE) AS day, 1 AS dep, 0 AS arr FROM t
  UNION ALL
  SELECT DOLocationID, CAST(lpep_dropoff_datetime AS DATE), 0, 1 FROM t
)
SELECT location_id, day, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net
FROM ends WHERE day IS NOT NULL GROUP BY location_id, day
