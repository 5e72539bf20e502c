WITH
-- include: trip_star
SELECT t.dropoff_month, t.dropoff_hour, COUNT(*) AS trips, CAST(SUM(f.passenger_count) AS BIGINT) AS passengers,
       COUNT(*) FILTER (WHERE f.passenger_count IS NULL) AS null_passenger_trips
FROM fact_trip f JOIN dim_trip_time t ON f.trip_time_id = t.trip_time_id
WHERE t.dropoff_datetime >= TIMESTAMP '2023-01-01' AND t.dropoff_datetime < TIMESTAMP '2023-06-01'
GROUP BY t.dropoff_month, t.dropoff_hour
