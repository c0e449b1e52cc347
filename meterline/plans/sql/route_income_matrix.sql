-- Income per origin-by-destination quadrant pair over every label seen at either end, 0 for absent pairs.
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
         ELSE 'Unknown' END AS dropoff_quadrant,
         total_amount
  FROM yellow_trips
), labels AS (
  SELECT pickup_quadrant AS label FROM q UNION SELECT dropoff_quadrant FROM q
)
SELECT l.label AS pickup_quadrant,
       coalesce(sum(CASE WHEN q.dropoff_quadrant = 'Invalid' THEN q.total_amount END), 0.0) AS "Invalid",
       coalesce(sum(CASE WHEN q.dropoff_quadrant = 'NE' THEN q.total_amount END), 0.0) AS "NE",
       coalesce(sum(CASE WHEN q.dropoff_quadrant = 'NW' THEN q.total_amount END), 0.0) AS "NW",
       coalesce(sum(CASE WHEN q.dropoff_quadrant = 'SE' THEN q.total_amount END), 0.0) AS "SE",
       coalesce(sum(CASE WHEN q.dropoff_quadrant = 'SW' THEN q.total_amount END), 0.0) AS "SW",
       coalesce(sum(CASE WHEN q.dropoff_quadrant = 'Unknown' THEN q.total_amount END), 0.0) AS "Unknown"
FROM labels l LEFT JOIN q ON q.pickup_quadrant = l.label
GROUP BY l.label
ORDER BY l.label
