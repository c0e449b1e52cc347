-- Tip statistics per drop-off quadrant over plausible typed trips only.
WITH plausible AS (
  SELECT * FROM (
    SELECT *, (epoch(tpep_dropoff_datetime)::BIGINT - epoch(tpep_pickup_datetime)::BIGINT) / 60.0 AS trip_duration_minutes
    FROM yellow_trips
  ) WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 180
    AND passenger_count > 0 AND passenger_count <= 6
    AND trip_distance > 0 AND trip_distance < 50
    AND pickup_latitude BETWEEN 40.4 AND 41.0 AND pickup_longitude BETWEEN -74.3 AND -73.7
    AND dropoff_latitude BETWEEN 40.4 AND 41.0 AND dropoff_longitude BETWEEN -74.3 AND -73.7
), q AS (
  SELECT CASE WHEN dropoff_longitude = 0 OR dropoff_latitude = 0 THEN 'Invalid'
         WHEN dropoff_longitude > -73.98 AND dropoff_latitude > 40.75 THEN 'NE'
         WHEN dropoff_longitude > -73.98 AND dropoff_latitude <= 40.75 THEN 'SE'
         WHEN dropoff_longitude <= -73.98 AND dropoff_latitude > 40.75 THEN 'NW'
         WHEN dropoff_longitude <= -73.98 AND dropoff_latitude <= 40.75 THEN 'SW'
         ELSE 'Unknown' END AS dropoff_quadrant, tip_amount, fare_amount
  FROM plausible
), m AS (
  SELECT *, avg(tip_amount) OVER (PARTITION BY dropoff_quadrant) AS mean_tip FROM q
)
SELECT dropoff_quadrant,
       avg(tip_amount) AS avg_tip,
       avg(CASE WHEN fare_amount <> 0 THEN tip_amount / fare_amount END) AS tip_percentage,
       sum(tip_amount) AS total_tips,
       count(*)::BIGINT AS trip_count,
       CASE WHEN count(tip_amount) < 2 OR avg(power(tip_amount - mean_tip, 2)) = 0 THEN NULL
            ELSE avg(power(tip_amount - mean_tip, 3)) / power(avg(power(tip_amount - mean_tip, 2)), 1.5) END AS tip_skewness,
       var_samp(tip_amount) AS tip_variance
FROM m
GROUP BY dropoff_quadrant
ORDER BY avg_tip DESC NULLS LAST, dropoff_quadrant
