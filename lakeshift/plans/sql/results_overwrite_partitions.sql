-- Each race holds all of its rows from the last drop that contained it.
WITH last_drop AS (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId)
SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, r.points, r.file_date
FROM results r JOIN last_drop l ON r.raceId = l.raceId AND r.file_date = l.fd
