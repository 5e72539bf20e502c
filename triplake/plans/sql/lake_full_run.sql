WITH
-- include: trip_star
SELECT 'raw' AS layer, 'yellow_taxi' AS table_name, COUNT(*) AS rows FROM yellow_taxi
  WHERE source_file <> 'yellow_tripdata_2023-01.parquet'
UNION ALL SELECT 'raw', 'green_taxi', COUNT(*) FROM green_taxi WHERE source_file <> 'green_tripdata_2023-01.parquet'
UNION ALL SELECT 'raw', 'fhv', COUNT(*) FROM fhv_trips WHERE source_file <> 'fhv_tripdata_2023-01.parquet'
UNION ALL SELECT 'raw', 'fhvhv', COUNT(*) FROM fhvhv_trips WHERE source_file <> 'fhvhv_tripdata_2023-01.parquet'
UNION ALL SELECT 'refined', 'yellow_taxi', (SELECT COUNT(*) FROM y_refined) + (SELECT COUNT(*) FROM y_repaired)
UNION ALL SELECT 'refined', 'green_taxi', (SELECT COUNT(*) FROM g_refined) + (SELECT COUNT(*) FROM g_repaired)
UNION ALL SELECT 'trusted', 'dim_vendor', COUNT(*) FROM dim_vendor
UNION ALL SELECT 'trusted', 'dim_trip_time', COUNT(*) FROM dim_trip_time
UNION ALL SELECT 'trusted', 'fact_trip', COUNT(*) FROM fact_trip
