WITH
-- include: trip_star
SELECT (SELECT COUNT(*) FROM trips) AS refined_rows,
       (SELECT COUNT(*) FROM fact_trip) AS fact_rows,
       (SELECT COUNT(*) FROM fact_trip WHERE vendor_id IS NULL) AS null_vendor_facts,
       (SELECT COUNT(*) FROM fact_trip f WHERE vendor_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM dim_vendor v WHERE v.vendor_id = f.vendor_id)) AS orphan_vendor_facts,
       (SELECT COUNT(*) FROM fact_trip f
          WHERE NOT EXISTS (SELECT 1 FROM dim_trip_time t WHERE t.trip_time_id = f.trip_time_id)) AS orphan_time_facts,
       (SELECT COUNT(*) FROM fact_trip WHERE fact_id IS NULL) AS null_fact_ids
