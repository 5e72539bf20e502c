WITH rows AS (
  SELECT 'yellow' AS car_type, VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         passenger_count, total_amount FROM yellow_taxi
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, total_amount FROM green_taxi
)
SELECT car_type, VendorID, pickup_datetime, dropoff_datetime, passenger_count, abs(total_amount) AS amount,
       COUNT(*) FILTER (WHERE total_amount > 0) AS charges, COUNT(*) FILTER (WHERE total_amount < 0) AS reversals
FROM rows WHERE total_amount IS NOT NULL AND total_amount <> 0
GROUP BY ALL
HAVING COUNT(*) FILTER (WHERE total_amount > 0) > 0 AND COUNT(*) FILTER (WHERE total_amount < 0) > 0
