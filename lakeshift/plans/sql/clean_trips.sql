-- Trips with passengers, distance and both locations; text nulls become 'NA'.
SELECT VendorID, lpep_pickup_datetime, coalesce(store_and_fwd_flag, 'NA') AS store_and_fwd_flag,
       PULocationID AS PickupLocationId, DOLocationID AS DropLocationId, passenger_count, trip_distance,
       fare_amount, year, month
FROM trips
WHERE passenger_count > 0 AND trip_distance > 0 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
