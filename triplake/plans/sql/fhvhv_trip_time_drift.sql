WITH t AS (
  SELECT hvfhs_license_num, source_file, trip_time,
         epoch(dropoff_datetime)::BIGINT - epoch(pickup_datetime)::BIGINT AS seconds,
         trip_time IS NULL OR pickup_datetime IS NULL OR dropoff_datetime IS NULL AS unknown
  FROM fhvhv_trips
)
SELECT hvfhs_license_num, source_file, COUNT(*) AS trips, COUNT(*) FILTER (WHERE unknown) AS unknown,
       COUNT(*) FILTER (WHERE NOT unknown AND abs(trip_time - seconds) > 0) AS differs,
       max(CASE WHEN NOT unknown THEN abs(trip_time - seconds) END) AS max_gap_seconds
FROM t GROUP BY ALL
