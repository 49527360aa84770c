-- Nationalities with more than 100 drivers.
SELECT nationality, count(*) AS driver_count FROM drivers GROUP BY nationality HAVING count(*) > 100
