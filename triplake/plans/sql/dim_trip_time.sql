WITH
-- include: trip_star
SELECT * FROM dim_trip_time
