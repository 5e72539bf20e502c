-- Distinct rows of both for-hire tables, the file left aside; the amount is all that the rider paid.
SELECT 'fhv' AS car_type, dispatching_base_num AS operator_code, pickup_datetime, dropOff_datetime AS dropoff_datetime,
       CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID, CAST(NULL AS DOUBLE) AS total_amount
FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM fhv_trips)
UNION ALL
SELECT 'fhvhv', hvfhs_license_num, pickup_datetime, dropoff_datetime, CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
       base_passenger_fare + coalesce(tolls, 0) + coalesce(bcf, 0) + coalesce(sales_tax, 0) + coalesce(congestion_surcharge, 0)
       + coalesce(airport_fee, 0) + coalesce(tips, 0)
FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM fhvhv_trips)
