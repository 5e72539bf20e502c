WITH
-- include: trip_star
SELECT * FROM fact_trip
