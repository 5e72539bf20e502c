-- Street-hail rows of both fleets, raw and staging together.
street AS (
  SELECT 'yellow' AS car_type, VendorID, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, PULocationID, DOLocationID FROM yellow_taxi
  UNION ALL SELECT 'yellow', VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID FROM yellow_staging
  UNION ALL SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID FROM green_taxi
  UNION ALL SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID FROM green_staging
)
