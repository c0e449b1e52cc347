-- Total income per drop-off quadrant, largest first (NULL last), ties by quadrant.
WITH q AS (
  SELECT CASE WHEN dropoff_longitude = 0 OR dropoff_latitude = 0 THEN 'Invalid'
         WHEN dropoff_longitude > -73.98 AND dropoff_latitude > 40.75 THEN 'NE'
         WHEN dropoff_longitude > -73.98 AND dropoff_latitude <= 40.75 THEN 'SE'
         WHEN dropoff_longitude <= -73.98 AND dropoff_latitude > 40.75 THEN 'NW'
         WHEN dropoff_longitude <= -73.98 AND dropoff_latitude <= 40.75 THEN 'SW'
         ELSE 'Unknown' END AS dropoff_quadrant, total_amount
  FROM yellow_trips
)
SELECT dropoff_quadrant, sum(total_amount) AS total_income
FROM q
GROUP BY dropoff_quadrant
ORDER BY total_income DESC NULLS LAST, dropoff_quadrant
