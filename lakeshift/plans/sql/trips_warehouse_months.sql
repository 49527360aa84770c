-- Per month, the trips that reach the daily summary and those left out.
WITH codes AS (
  SELECT year, month, payment_type BETWEEN 1 AND 6 AND trip_type BETWEEN 1 AND 2 AS coded, fare_amount,
         (SELECT count(*) FROM zones z WHERE z.location_id = PULocationID) AS places
  FROM trips
)
SELECT year, month, count(*) AS silver_trips,
       CAST(coalesce(sum(places) FILTER (WHERE coded), 0) AS BIGINT) AS gold_trips,
       count(*) FILTER (WHERE coded IS NOT TRUE OR places = 0) AS left_out,
       sum(fare_amount * places) FILTER (WHERE coded AND places > 0) AS fare_amount
FROM codes GROUP BY year, month
