-- Origin-by-destination route matrix over every label seen at either end, zeros for absent pairs.
WITH q AS (
  SELECT CASE WHEN pickup_longitude = 0 OR pickup_latitude = 0 THEN 'Invalid'
         WHEN pickup_longitude > -73.98 AND pickup_latitude > 40.75 THEN 'NE'
         WHEN pickup_longitude > -73.98 AND pickup_latitude <= 40.75 THEN 'SE'
         WHEN pickup_longitude <= -73.98 AND pickup_latitude > 40.75 THEN 'NW'
         WHEN pickup_longitude <= -73.98 AND pickup_latitude <= 40.75 THEN 'SW'
         ELSE 'Unknown' END AS pickup_quadrant,
         CASE WHEN dropoff_longitude = 0 OR dropoff_latitude = 0 THEN 'Invalid'
         WHEN dropoff_longitude > -73.98 AND dropoff_latitude > 40.75 THEN 'NE'
         WHEN dropoff_longitude > -73.98 AND dropoff_latitude <= 40.75 THEN 'SE'
         WHEN dropoff_longitude <= -73.98 AND dropoff_latitude > 40.75 THEN 'NW'
         WHEN dropoff_longitude <= -73.98 AND dropoff_latitude <= 40.75 THEN 'SW'
         ELSE 'Unknown' END AS dropoff_quadrant
  FROM yellow_trips
), labels AS (
  SELECT pickup_quadrant AS label FROM q UNION SELECT dropoff_quadrant FROM q
)
SELECT l.label AS pickup_quadrant,
       sum(CASE WHEN q.dropoff_quadrant = 'Invalid' THEN 1 ELSE 0 END)::BIGINT AS "Invalid",
       sum(CASE WHEN q.dropoff_quadrant = 'NE' THEN 1 ELSE 0 END)::BIGINT AS "NE",
       sum(CASE WHEN q.dropoff_quadrant = 'NW' THEN 1 ELSE 0 END)::BIGINT AS "NW",
       sum(CASE WHEN q.dropoff_quadrant = 'SE' THEN 1 ELSE 0 END)::BIGINT AS "SE",
       sum(CASE WHEN q.dropoff_quadrant = 'SW' THEN 1 ELSE 0 END)::BIGINT AS "SW",
       sum(CASE WHEN q.dropoff_quadrant = 'Unknown' THEN 1 ELSE 0 END)::BIGINT AS "Unknown"
FROM labels l LEFT JOIN q ON q.pickup_quadrant = l.label
GROUP BY l.label
ORDER BY l.label
