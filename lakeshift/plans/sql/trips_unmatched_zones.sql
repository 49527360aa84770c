-- Pickup zone values without a lookup entry, with their trip counts.
SELECT PULocationID, count(*) AS trip_count FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM zones z WHERE z.location_id = t.PULocationID)
GROUP BY PULocationID
