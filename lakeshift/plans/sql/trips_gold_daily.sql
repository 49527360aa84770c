-- Gold daily summary per folder month, borough and pickup day.
WITH pay AS (SELECT * FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'),
                                   (5, 'Unknown'), (6, 'Voided trip')) v(payment_type, payment_type_desc)),
     tt AS (SELECT * FROM (VALUES (1, 'Street-hail'), (2, 'Dispatch')) v(trip_type, trip_type_desc)),
     e AS (
  SELECT t.*, z.borough, CAST(t.lpep_pickup_datetime AS DATE) AS trip_date, pay.payment_type_desc, tt.trip_type_desc
  FROM trips t
  JOIN zones z ON t.PULocationID = z.location_id
  JOIN pay ON t.payment_type = pay.payment_type
  JOIN tt ON t.trip_type = tt.trip_type
)
SELECT year, month, borough, trip_date, dayname(trip_date) AS trip_day,
       CASE WHEN dayofweek(trip_date) IN (0, 6) THEN 'Y' ELSE 'N' END AS trip_day_weekend_ind,
       count(*) FILTER (WHERE payment_type_desc = 'Credit card') AS card_trip_count,
       count(*) FILTER (WHERE payment_type_desc = 'Cash') AS cash_trip_count,
       count(*) FILTER (WHERE trip_type_desc = 'Street-hail') AS street_hail_trip_count,
       count(*) FILTER (WHERE trip_type_desc = 'Dispatch') AS dispatch_trip_count,
       sum(trip_distance) AS trip_distance,
       CAST(sum(datediff('minute', date_trunc('minute', lpep_pickup_datetime), date_trunc('minute', lpep_dropoff_datetime))) AS BIGINT) AS trip_duration,
       sum(fare_amount) AS fare_amount
FROM e GROUP BY year, month, borough, trip_date
