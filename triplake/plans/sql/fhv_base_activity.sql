SELECT upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')) AS base, source_file, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE SR_Flag = 1) AS shared_rides,
       COUNT(*) FILTER (WHERE Affiliated_base_number IS NULL) AS affiliation_missing,
       COUNT(*) FILTER (WHERE upper(regexp_replace(Affiliated_base_number, '^\s+|\s+$', '', 'g'))
                              <> upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g'))) AS affiliation_differs
FROM fhv_trips GROUP BY ALL
