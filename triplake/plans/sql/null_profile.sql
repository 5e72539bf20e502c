-- Every stored column but source_file, per table and file; NULL is marked with a character no
-- value holds, because UNPIVOT drops NULL values.
SELECT 'yellow_taxi' AS table_name, source_file, column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE v = chr(0)) AS nulls
FROM (UNPIVOT (SELECT source_file, coalesce(COLUMNS(* EXCLUDE (source_file))::VARCHAR, chr(0)) FROM yellow_taxi)
      ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE v)
GROUP BY ALL
UNION ALL
SELECT 'green_taxi' AS table_name, source_file, column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE v = chr(0)) AS nulls
FROM (UNPIVOT (SELECT source_file, coalesce(COLUMNS(* EXCLUDE (source_file))::VARCHAR, chr(0)) FROM green_taxi)
      ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE v)
GROUP BY ALL
UNION ALL
SELECT 'yellow_staging' AS table_name, source_file, column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE v = chr(0)) AS nulls
FROM (UNPIVOT (SELECT source_file, coalesce(COLUMNS(* EXCLUDE (source_file))::VARCHAR, chr(0)) FROM yellow_staging)
      ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE v)
GROUP BY ALL
UNION ALL
SELECT 'green_staging' AS table_name, source_file, column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE v = chr(0)) AS nulls
FROM (UNPIVOT (SELECT source_file, coalesce(COLUMNS(* EXCLUDE (source_file))::VARCHAR, chr(0)) FROM green_staging)
      ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE v)
GROUP BY ALL
UNION ALL
SELECT 'fhv_trips' AS table_name, source_file, column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE v = chr(0)) AS nulls
FROM (UNPIVOT (SELECT source_file, coalesce(COLUMNS(* EXCLUDE (source_file))::VARCHAR, chr(0)) FROM fhv_trips)
      ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE v)
GROUP BY ALL
UNION ALL
SELECT 'fhvhv_trips' AS table_name, source_file, column_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE v = chr(0)) AS nulls
FROM (UNPIVOT (SELECT source_file, coalesce(COLUMNS(* EXCLUDE (source_file))::VARCHAR, chr(0)) FROM fhvhv_trips)
      ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE v)
GROUP BY ALL
