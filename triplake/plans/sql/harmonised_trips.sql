WITH
-- include: trip_star
SELECT * FROM harmonised
