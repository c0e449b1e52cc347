-- Known-vendor pickups, exact distance p90 and sample price deviation per UTC hour, busiest first.
WITH t AS (
  SELECT hour(timezone('UTC', tpep_pickup_datetime))::INT AS pickup_hour, VendorID, trip_distance, total_amount FROM yellow_trips
), ranked AS (
  SELECT pickup_hour, trip_distance,
         row_number() OVER (PARTITION BY pickup_hour ORDER BY trip_distance) AS rk,
         count(*) OVER (PARTITION BY pickup_hour) AS n
  FROM t WHERE trip_distance IS NOT NULL
), p90 AS (
  SELECT pickup_hour, max(CASE WHEN rk = greatest(1, ceil(0.9 * n)) THEN trip_distance END) AS distance_p90
  FROM ranked GROUP BY pickup_hour
), base AS (
  SELECT pickup_hour, count(VendorID)::BIGINT AS pickup_count, stddev_samp(total_amount) AS price_stddev
  FROM t GROUP BY pickup_hour
)
SELECT b.pickup_hour, b.pickup_count, p.distance_p90, b.price_stddev
FROM base b LEFT JOIN p90 p ON b.pickup_hour IS NOT DISTINCT FROM p.pickup_hour
ORDER BY b.pickup_count DESC, b.pickup_hour NULLS FIRST
