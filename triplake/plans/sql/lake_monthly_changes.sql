-- One fact per trip (fleet, vendor, times) from the newest monthly file that holds it; of that file's rows,
-- the one with the largest amount, then the most passengers.
WITH delivered AS (
  SELECT 'yellow_taxi' AS car_type, VendorID, CAST(passenger_count AS BIGINT) AS passenger_count, total_amount,
         tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, right(source_file, 15) AS month FROM yellow_taxi
  UNION ALL SELECT 'yellow_taxi', VendorID, CAST(trunc(passenger_count) AS BIGINT), total_amount,
         tpep_pickup_datetime, tpep_dropoff_datetime, right(source_file, 15) FROM yellow_staging
  UNION ALL SELECT 'green_taxi', VendorID, CAST(passenger_count AS BIGINT), total_amount,
         lpep_pickup_datetime, lpep_dropoff_datetime, right(source_file, 15) FROM green_taxi
  UNION ALL SELECT 'green_taxi', VendorID, CAST(trunc(passenger_count) AS BIGINT), total_amount,
         lpep_pickup_datetime, lpep_dropoff_datetime, right(source_file, 15) FROM green_staging
),
trips AS (
  SELECT *, CASE WHEN VendorID = 1 THEN 'Creative Mobile Technologies, LLC' WHEN VendorID = 2 THEN 'Curb Mobility, LLC'
                 WHEN VendorID = 6 THEN 'Myle Technologies Inc' WHEN VendorID = 7 AND car_type = 'yellow_taxi' THEN 'Helix'
                 ELSE 'Unknown' END AS vendor_name
  FROM delivered
  QUALIFY row_number() OVER (PARTITION BY car_type, VendorID, pickup, dropoff
                             ORDER BY month DESC, total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST) = 1
),
keyed AS (
  SELECT *, sha256(CAST(VendorID AS VARCHAR) || vendor_name || car_type) AS vendor_id,
         CAST(pickup AS VARCHAR) || CAST(dropoff AS VARCHAR) AS times FROM trips
)
SELECT sha256(vendor_id || times || CAST(total_amount AS VARCHAR) || CAST(passenger_count AS VARCHAR)) AS fact_id,
       vendor_id, sha256(times) AS trip_time_id, passenger_count, total_amount
FROM keyed
