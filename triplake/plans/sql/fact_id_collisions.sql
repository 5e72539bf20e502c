WITH
-- include: trip_star
, per_tuple AS (
  SELECT fact_id, vendor_id, trip_time_id, passenger_count, total_amount, COUNT(*) AS n
  FROM fact_trip WHERE fact_id IS NOT NULL GROUP BY ALL
)
SELECT fact_id, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows FROM per_tuple
GROUP BY fact_id HAVING SUM(n) > 1
