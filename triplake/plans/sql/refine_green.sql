WITH
-- include: trip_star
SELECT * FROM g_refined
