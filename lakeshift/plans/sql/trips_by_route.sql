-- Trip count and fare (exact, rounded half-up to cents) per folder month and route.
SELECT year, month, PULocationID AS pu_location_id, DOLocationID AS do_location_id, count(*) AS total_trip_count,
       CAST(round(sum(CAST(fare_amount AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_fare_amount
FROM trips GROUP BY ALL
