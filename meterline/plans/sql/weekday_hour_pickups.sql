-- Trips, known-vendor pickups and mean income per (UTC pickup weekday, hour), Monday first, then clock order.
WITH t AS (
  SELECT strftime(timezone('UTC', tpep_pickup_datetime), '%A') AS day_of_week,
         hour(timezone('UTC', tpep_pickup_datetime))::INT AS pickup_hour, VendorID, total_amount
  FROM yellow_trips
)
SELECT day_of_week, pickup_hour, count(*)::BIGINT AS trips, count(VendorID)::BIGINT AS pickup_count,
       avg(total_amount) AS avg_income
FROM t
GROUP BY day_of_week, pickup_hour
ORDER BY array_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], day_of_week) NULLS FIRST,
         day_of_week NULLS FIRST, pickup_hour NULLS FIRST
