WITH counts AS (
  SELECT 'yellow_taxi' AS table_name, (SELECT COUNT(*) FROM yellow_taxi) AS rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM yellow_taxi)) AS distinct_rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime
                                FROM yellow_taxi)) AS distinct_keys
  UNION ALL
  SELECT 'green_taxi', (SELECT COUNT(*) FROM green_taxi), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM green_taxi)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_taxi))
  UNION ALL
  SELECT 'yellow_staging', (SELECT COUNT(*) FROM yellow_staging),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM yellow_staging)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime
                                FROM yellow_staging))
  UNION ALL
  SELECT 'green_staging', (SELECT COUNT(*) FROM green_staging),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM green_staging)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime
                                FROM green_staging))
)
SELECT table_name, rows, distinct_rows, distinct_keys, rows - distinct_keys AS removed FROM counts
