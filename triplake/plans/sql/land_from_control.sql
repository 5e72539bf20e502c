WITH control AS (
  SELECT DISTINCT lower(regexp_replace(car_type, '^\s+|\s+$', '', 'g')) AS car_type, year, month, ingest, updated_at
  FROM ingest_control
), valid AS (
  SELECT * FROM control
  WHERE car_type IN ('yellow', 'green', 'fhv', 'fhvhv') AND month BETWEEN 1 AND 12 AND year IS NOT NULL
), latest AS (
  SELECT * FROM valid
  WHERE updated_at = (SELECT max(updated_at) FROM valid v
                      WHERE v.car_type = valid.car_type AND v.year = valid.year AND v.month = valid.month)
), chosen AS (
  SELECT car_type, year, month FROM latest GROUP BY ALL HAVING bool_and(coalesce(ingest, false))
), files AS (
  SELECT 'yellow' AS car_type, source_file FROM yellow_taxi
  UNION ALL SELECT 'green', source_file FROM green_taxi
  UNION ALL SELECT 'fhv', source_file FROM fhv_trips
  UNION ALL SELECT 'fhvhv', source_file FROM fhvhv_trips
), periods AS (
  SELECT car_type, CAST(regexp_extract(source_file, '_(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) AS source_year,
         CAST(regexp_extract(source_file, '_(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER) AS source_month
  FROM files
)
SELECT p.car_type, p.source_year, p.source_month, COUNT(*) AS rows
FROM periods p JOIN chosen c ON p.car_type = c.car_type AND p.source_year = c.year AND p.source_month = c.month
GROUP BY ALL
