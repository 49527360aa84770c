-- Circuits below id 70 joined to the 2019 races (inner join).
SELECT c.name AS circuit_name, c.location, c.country, r.name AS race_name, r.round
FROM (SELECT * FROM circuits WHERE circuitId < 70) c
JOIN (SELECT * FROM races WHERE year = 2019) r ON c.circuitId = r.circuitId
