-- Every trip with both quadrants and the full English name of the UTC pickup weekday.
SELECT *,
       CASE WHEN pickup_longitude = 0 OR pickup_latitude = 0 THEN 'Invalid'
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
       strftime(timezone('UTC', tpep_pickup_datetime), '%A') AS day_of_week
FROM yellow_trips
