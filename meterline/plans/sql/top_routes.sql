-- The ten busiest routes with their 1-based position.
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
), c AS (
  SELECT pickup_quadrant, dropoff_quadrant, count(*)::BIGINT AS count FROM q GROUP BY 1, 2
), r AS (
  SELECT row_number() OVER (ORDER BY count DESC, pickup_quadrant, dropoff_quadrant)::INT AS position, *
  FROM c
)
SELECT position, pickup_quadrant, dropoff_quadrant, count FROM r WHERE position <= 10 ORDER BY position
