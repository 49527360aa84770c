-- Row counts of the processed tables after every drop has been ingested.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn
    FROM results) WHERE rn = 1
)
SELECT 'circuits' AS table_name, count(*) AS row_count FROM circuits
UNION ALL SELECT 'races', count(*) FROM races
UNION ALL SELECT 'constructors', count(*) FROM constructors
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'results', count(*) FROM (SELECT DISTINCT resultId, raceId FROM kept)
