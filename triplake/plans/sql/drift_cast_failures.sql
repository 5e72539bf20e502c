WITH cols AS (
  SELECT 'yellow_staging' AS table_name, 'passenger_count' AS column_name, passenger_count AS x FROM yellow_staging
  UNION ALL SELECT 'yellow_staging', 'RatecodeID', RatecodeID FROM yellow_staging
  UNION ALL SELECT 'yellow_staging', 'payment_type', payment_type FROM yellow_staging
  UNION ALL SELECT 'green_staging', 'RatecodeID', RatecodeID FROM green_staging
  UNION ALL SELECT 'green_staging', 'passenger_count', passenger_count FROM green_staging
  UNION ALL SELECT 'green_staging', 'payment_type', payment_type FROM green_staging
  UNION ALL SELECT 'green_staging', 'trip_type', trip_type FROM green_staging
)
SELECT table_name, column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE x IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE isnan(x) OR isinf(x)) AS not_finite,
       COUNT(*) FILTER (WHERE isfinite(x) AND (x >= 9223372036854775808.0 OR x < -9223372036854775808.0)) AS out_of_range,
       COUNT(*) FILTER (WHERE isfinite(x) AND x < 9223372036854775808.0 AND x >= -9223372036854775808.0 AND x <> floor(x)) AS fractional,
       COUNT(*) FILTER (WHERE isfinite(x) AND x < 9223372036854775808.0 AND x >= -9223372036854775808.0 AND x = floor(x)) AS whole
FROM cols GROUP BY ALL
