-- Trips per payment type, null included.
SELECT payment_type, count(*) AS number_of_records FROM trips GROUP BY payment_type
