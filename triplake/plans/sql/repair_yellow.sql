WITH
-- include: trip_star
SELECT * FROM y_repaired
