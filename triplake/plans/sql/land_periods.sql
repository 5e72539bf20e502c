-- All fleets, 2023, months 1-6, minus the excluded 2023-01.
WITH files AS (
  SELECT 'yellow' AS car_type, source_file FROM yellow_taxi
  UNION ALL SELECT 'green', source_file FROM green_taxi
  UNION ALL SELECT 'fhv', source_file FROM fhv_trips
  UNION ALL SELECT 'fhvhv', source_file FROM fhvhv_trips
), periods AS (
  SELECT car_type, CAST(regexp_extract(source_file, '_(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) AS source_year,
         CAST(regexp_extract(source_file, '_(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER) AS source_month
  FROM files
)
SELECT car_type, source_year, source_month, COUNT(*) AS rows FROM periods
WHERE source_year = 2023 AND source_month BETWEEN 2 AND 6
GROUP BY ALL
