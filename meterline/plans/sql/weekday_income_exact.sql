-- Trips, mean income and exact income quartiles (rank ceil(p*n)) per UTC pickup weekday, Monday first.
WITH t AS (
  SELECT strftime(timezone('UTC', tpep_pickup_datetime), '%A') AS day_of_week, total_amount FROM yellow_trips
), ranked AS (
  SELECT day_of_week, total_amount,
         row_number() OVER (PARTITION BY day_of_week ORDER BY total_amount) AS rk,
         count(*) OVER (PARTITION BY day_of_week) AS n
  FROM t WHERE total_amount IS NOT NULL
), quartiles AS (
  SELECT day_of_week,
         max(CASE WHEN rk = greatest(1, ceil(0.25 * n)) THEN total_amount END) AS income_q1,
         max(CASE WHEN rk = greatest(1, ceil(0.5 * n)) THEN total_amount END) AS income_median,
         max(CASE WHEN rk = greatest(1, ceil(0.75 * n)) THEN total_amount END) AS income_q3
  FROM ranked GROUP BY day_of_week
), base AS (
  SELECT day_of_week, count(*)::BIGINT AS trip_count, avg(total_amount) AS avg_income FROM t GROUP BY day_of_week
)
SELECT b.day_of_week, b.trip_count, b.avg_income, q.income_q1, q.income_median, q.income_q3
FROM base b LEFT JOIN quartiles q ON b.day_of_week IS NOT DISTINCT FROM q.day_of_week
ORDER BY array_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], b.day_of_week) NULLS FIRST
