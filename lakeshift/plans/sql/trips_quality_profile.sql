-- Range, mean and null count of the trip total over all folders.
SELECT min(total_amount) AS min_total_amount, max(total_amount) AS max_total_amount,
       avg(total_amount) AS avg_total_amount, count(*) AS total_number_of_records,
       count(total_amount) AS not_null_total_number_of_records
FROM trips
