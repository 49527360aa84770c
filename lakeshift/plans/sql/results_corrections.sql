-- Race results that a later drop changed.
WITH sent AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (
    PARTITION BY resultId, raceId, driverId, file_date
    ORDER BY position NULLS LAST, positionText NULLS LAST, points NULLS LAST
  ) = 1
), seen AS (
  SELECT resultId, raceId, driverId, file_date, position, positionText, points,
         lag(file_date) OVER w AS old_date, lag(position) OVER w AS old_position,
         lag(positionText) OVER w AS old_text, lag(points) OVER w AS old_points
  FROM sent WINDOW w AS (PARTITION BY resultId, raceId, driverId ORDER BY file_date)
)
SELECT resultId AS result_id, raceId AS race_id, file_date, old_date AS old_file_date, driverId AS driver_id,
       old_position, position AS new_position, old_text AS old_position_text, positionText AS new_position_text,
       old_points, points AS new_points
FROM seen
WHERE old_date IS NOT NULL
  AND (old_position IS DISTINCT FROM position OR old_text IS DISTINCT FROM positionText OR old_points IS DISTINCT FROM points)
