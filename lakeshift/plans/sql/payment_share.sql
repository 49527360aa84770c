-- Cash and card counts and half-up percentages per pickup borough.
WITH p AS (
  SELECT z.borough, count(*) AS total_trips, count(*) FILTER (WHERE t.payment_type = 2) AS cash_trips,
         count(*) FILTER (WHERE t.payment_type = 1) AS card_trips
  FROM trips t LEFT JOIN zones z ON t.PULocationID = z.location_id
  WHERE t.payment_type IN (1, 2)
  GROUP BY z.borough
)
SELECT borough, total_trips, cash_trips, card_trips,
       CAST(CAST((2 * cash_trips * 10000 + total_trips) // (2 * total_trips) AS DECIMAL(7,0)) / 100 AS DECIMAL(5,2)) AS cash_trips_percentage,
       CAST(CAST((2 * card_trips * 10000 + total_trips) // (2 * total_trips) AS DECIMAL(7,0)) / 100 AS DECIMAL(5,2)) AS card_trips_percentage
FROM p
