WITH
-- include: trip_star
SELECT * FROM dim_trip_time WHERE dropoff_month > 6 ORDER BY dropoff_datetime
