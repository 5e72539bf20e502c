WITH
-- include: trip_star
SELECT fact_id, 2 * COUNT(*) AS copies FROM fact_trip GROUP BY fact_id
