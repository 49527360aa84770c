-- Rows per monthly folder.
SELECT year, month, count(*) AS row_count FROM trips GROUP BY year, month
