WITH
-- include: trip_star
, daily AS (
  SELECT CAST(t.dropoff_datetime AS DATE) AS d, t.dropoff_hour, SUM(f.passenger_count) AS passengers
  FROM fact_trip f JOIN dim_trip_time t ON f.trip_time_id = t.trip_time_id
  WHERE t.dropoff_datetime >= TIMESTAMP '2023-05-01' AND t.dropoff_datetime < TIMESTAMP '2023-06-01'
  GROUP BY 1, 2
)
SELECT dropoff_hour, COUNT(passengers) AS days, AVG(passengers) AS mean_passengers
FROM daily GROUP BY dropoff_hour HAVING COUNT(passengers) > 0
