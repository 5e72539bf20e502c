WITH classed AS (
  SELECT *, (year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) - 1)
            - (CAST(regexp_extract(source_file, '_(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) * 12
               + CAST(regexp_extract(source_file, '_(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER) - 1) AS diff
  FROM yellow_taxi
)
SELECT * EXCLUDE (diff, reason), reason FROM (
  SELECT *, CASE WHEN diff IS NULL OR diff NOT BETWEEN -1 AND 0 THEN 'stray_date'
                 WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'negative_duration' END AS reason
  FROM classed)
WHERE reason IS NOT NULL
