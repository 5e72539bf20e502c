WITH
-- include: trip_star
SELECT * FROM dim_trip_time
WHERE dropoff_datetime < TIMESTAMP '2023-01-01' OR dropoff_datetime >= TIMESTAMP '2023-06-01'
ORDER BY dropoff_datetime
