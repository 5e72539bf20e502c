WITH
-- include: trip_star
SELECT * FROM dim_vendor
