-- Typed trips hit by each data-quality rule, after the table's row count.
WITH t AS (SELECT * FROM yellow_trips), c AS (
  SELECT count(*) AS "rows",
    count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor,
    count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup_time,
    count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_dropoff_time,
    count(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) AS dropoff_not_after_pickup,
    count(*) FILTER (WHERE epoch(tpep_dropoff_datetime)::BIGINT - epoch(tpep_pickup_datetime)::BIGINT > 10800) AS longer_than_3_hours,
    count(*) FILTER (WHERE pickup_longitude = 0 OR pickup_latitude = 0) AS zero_pickup_coordinate,
    count(*) FILTER (WHERE dropoff_longitude = 0 OR dropoff_latitude = 0) AS zero_dropoff_coordinate,
    count(*) FILTER (WHERE pickup_longitude IS NULL OR pickup_latitude IS NULL) AS null_pickup_coordinate,
    count(*) FILTER (WHERE dropoff_longitude IS NULL OR dropoff_latitude IS NULL) AS null_dropoff_coordinate,
    count(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
    count(*) FILTER (WHERE passenger_count < 1 OR passenger_count > 6) AS passengers_out_of_range,
    count(*) FILTER (WHERE trip_distance <= 0) AS distance_not_positive,
    count(*) FILTER (WHERE trip_distance >= 50) AS distance_50_miles_or_more,
    count(*) FILTER (WHERE fare_amount = 0) AS zero_fare,
    count(*) FILTER (WHERE total_amount < 0) AS negative_total,
    count(*) FILTER (WHERE abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge)) > 0.005) AS total_differs_from_parts,
    count(*) FILTER (WHERE store_and_fwd_flag NOT IN ('Y', 'N')) AS flag_not_y_or_n
  FROM t
)
SELECT position::INT AS position, rule, trips::BIGINT AS trips FROM c
UNPIVOT (trips FOR rule IN ("rows", null_vendor, null_pickup_time, null_dropoff_time, dropoff_not_after_pickup,
  longer_than_3_hours, zero_pickup_coordinate, zero_dropoff_coordinate, null_pickup_coordinate, null_dropoff_coordinate,
  null_passengers, passengers_out_of_range, distance_not_positive, distance_50_miles_or_more, zero_fare, negative_total,
  total_differs_from_parts, flag_not_y_or_n))
JOIN (SELECT * FROM (VALUES ('rows', 1), ('null_vendor', 2), ('null_pickup_time', 3), ('null_dropoff_time', 4),
  ('dropoff_not_after_pickup', 5), ('longer_than_3_hours', 6), ('zero_pickup_coordinate', 7), ('zero_dropoff_coordinate', 8),
  ('null_pickup_coordinate', 9), ('null_dropoff_coordinate', 10), ('null_passengers', 11), ('passengers_out_of_range', 12),
  ('distance_not_positive', 13), ('distance_50_miles_or_more', 14), ('zero_fare', 15), ('negative_total', 16),
  ('total_differs_from_parts', 17), ('flag_not_y_or_n', 18)) AS o(name, position)) ON name = rule
ORDER BY position
