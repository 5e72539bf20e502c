WITH
-- include: trip_star
, hourly AS (
  SELECT t.dropoff_hour, SUM(f.passenger_count) AS total
  FROM fact_trip f JOIN dim_trip_time t ON f.trip_time_id = t.trip_time_id
  WHERE t.dropoff_datetime >= TIMESTAMP '2023-01-01' AND t.dropoff_datetime < TIMESTAMP '2023-06-01'
  GROUP BY t.dropoff_hour
)
SELECT dropoff_hour,
       CASE WHEN total IS NULL THEN NULL ELSE format('{:,}', CAST(floor(total) AS BIGINT)) END AS avg_hourly_passengers_count
FROM hourly ORDER BY dropoff_hour
