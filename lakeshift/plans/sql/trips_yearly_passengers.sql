-- Trips per calendar pickup year and passenger count.
SELECT CAST(year(lpep_pickup_datetime) AS INTEGER) AS pickup_year, passenger_count, count(*) AS trip_count
FROM trips GROUP BY 1, 2
