-- count, mean, sample stddev, min and max of passenger count and distance.
SELECT 'count' AS summary, CAST(count(passenger_count) AS DOUBLE) AS passenger_count, CAST(count(trip_distance) AS DOUBLE) AS trip_distance FROM trips
UNION ALL SELECT 'mean', avg(passenger_count), avg(trip_distance) FROM trips
UNION ALL SELECT 'stddev', stddev_samp(passenger_count), stddev_samp(trip_distance) FROM trips
UNION ALL SELECT 'min', CAST(min(passenger_count) AS DOUBLE), min(trip_distance) FROM trips
UNION ALL SELECT 'max', CAST(max(passenger_count) AS DOUBLE), max(trip_distance) FROM trips
