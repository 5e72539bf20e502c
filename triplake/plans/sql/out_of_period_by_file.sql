WITH rows AS (
  SELECT 'yellow_taxi' AS table_name, source_file, tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dr FROM yellow_taxi
  UNION ALL SELECT 'green_taxi', source_file, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_taxi
  UNION ALL SELECT 'yellow_staging', source_file, tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_staging
  UNION ALL SELECT 'green_staging', source_file, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_staging
  UNION ALL SELECT 'fhv_trips', source_file, pickup_datetime, dropOff_datetime FROM fhv_trips
  UNION ALL SELECT 'fhvhv_trips', source_file, pickup_datetime, dropoff_datetime FROM fhvhv_trips
), classed AS (
  SELECT *, (year(pu) * 12 + month(pu) - 1)
            - (CAST(regexp_extract(source_file, '_(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) * 12
               + CAST(regexp_extract(source_file, '_(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER) - 1) AS diff
  FROM rows
)
SELECT table_name, source_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE diff = 0) AS in_month, COUNT(*) FILTER (WHERE diff = -1) AS previous_month,
       COUNT(*) FILTER (WHERE diff < -1) AS earlier, COUNT(*) FILTER (WHERE diff > 0) AS later,
       COUNT(*) FILTER (WHERE dr < pu) AS dropoff_before_pickup
FROM classed GROUP BY ALL
