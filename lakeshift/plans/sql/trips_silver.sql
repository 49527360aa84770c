-- Silver trips: every raw row, four columns renamed (subset shown).
SELECT VendorID AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, RatecodeID AS rate_code_id,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id, passenger_count, trip_distance,
       fare_amount, payment_type, trip_type, year, month
FROM trips
