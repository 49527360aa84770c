-- Trips per pickup borough (exact names), unmatched zones dropped.
SELECT z.borough, count(*) AS number_of_trips FROM trips t JOIN zones z ON t.PULocationID = z.location_id
GROUP BY z.borough
