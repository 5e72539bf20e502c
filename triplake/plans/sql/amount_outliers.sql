WITH rows AS (
  SELECT 'yellow' AS car_type, source_file, VendorID, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, passenger_count, total_amount FROM yellow_taxi
  UNION ALL
  SELECT 'green', source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, total_amount
  FROM green_taxi
), ranked AS (
  SELECT car_type, source_file, total_amount,
         row_number() OVER (PARTITION BY car_type, source_file ORDER BY total_amount) AS r,
         COUNT(*) OVER (PARTITION BY car_type, source_file) AS n
  FROM rows WHERE total_amount IS NOT NULL
), quartiles AS (
  SELECT car_type, source_file,
         max(total_amount) FILTER (WHERE r = CAST(ceil(0.25 * n) AS BIGINT)) AS q1,
         max(total_amount) FILTER (WHERE r = CAST(ceil(0.75 * n) AS BIGINT)) AS q3
  FROM ranked GROUP BY ALL
), fences AS (
  SELECT car_type, source_file, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM quartiles
)
SELECT r.car_type, r.source_file, r.VendorID, r.pickup_datetime, r.dropoff_datetime, r.passenger_count, r.total_amount,
       f.lower_fence, f.upper_fence
FROM rows r JOIN fences f ON r.car_type = f.car_type AND r.source_file = f.source_file
WHERE r.total_amount < f.lower_fence OR r.total_amount > f.upper_fence
