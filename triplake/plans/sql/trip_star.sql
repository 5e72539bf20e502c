-- Refine (one row per vendor and trip times; the survivor is the row with the largest amount, then
-- the most passengers), repair (the January staging file cast to refined types, truncating toward
-- zero, deduplicated within the file), harmonise both fleets, then derive the star.
y_refined AS (
  SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime
                                 ORDER BY total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST) AS rn
    FROM (SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime
          FROM yellow_taxi)) WHERE rn = 1
),
y_repaired AS (
  SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime
                                 ORDER BY total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST) AS rn
    FROM (SELECT CAST(VendorID AS BIGINT) AS VendorID, CAST(trunc(passenger_count) AS BIGINT) AS passenger_count,
                 CAST(total_amount AS DOUBLE) AS total_amount, tpep_pickup_datetime, tpep_dropoff_datetime
          FROM yellow_staging)) WHERE rn = 1
),
g_refined AS (
  SELECT VendorID, passenger_count, total_amount, lpep_pickup_datetime, lpep_dropoff_datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime, lpep_dropoff_datetime
                                 ORDER BY total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST) AS rn
    FROM (SELECT VendorID, passenger_count, total_amount, lpep_pickup_datetime, lpep_dropoff_datetime
          FROM green_taxi)) WHERE rn = 1
),
g_repaired AS (
  SELECT VendorID, passenger_count, total_amount, lpep_pickup_datetime, lpep_dropoff_datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime, lpep_dropoff_datetime
                                 ORDER BY total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST) AS rn
    FROM (SELECT CAST(VendorID AS BIGINT) AS VendorID, CAST(trunc(passenger_count) AS BIGINT) AS passenger_count,
                 CAST(total_amount AS DOUBLE) AS total_amount, lpep_pickup_datetime, lpep_dropoff_datetime
          FROM green_staging)) WHERE rn = 1
),
trips AS (
  SELECT VendorID AS vendor_code, passenger_count, total_amount,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         'yellow_taxi' AS car_type,
         CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
                       WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Unknown' END AS vendor_name
  FROM (SELECT * FROM y_refined UNION ALL SELECT * FROM y_repaired)
  UNION ALL
  SELECT VendorID, passenger_count, total_amount, lpep_pickup_datetime, lpep_dropoff_datetime,
         'green_taxi',
         CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
                       WHEN 6 THEN 'Myle Technologies Inc' ELSE 'Unknown' END
  FROM (SELECT * FROM g_refined UNION ALL SELECT * FROM g_repaired)
),
harmonised AS (
  SELECT vendor_code, passenger_count, total_amount, pickup_datetime, dropoff_datetime, car_type, vendor_name,
         CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(month(dropoff_datetime) AS INTEGER) AS dropoff_month, CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour
  FROM trips
),
keyed AS (
  SELECT *, sha256(CAST(pickup_datetime AS VARCHAR) || CAST(dropoff_datetime AS VARCHAR)) AS trip_time_id,
         sha256(CAST(vendor_code AS VARCHAR) || vendor_name || car_type) AS vendor_id
  FROM harmonised
),
fact_trip AS (
  SELECT sha256(vendor_id || CAST(pickup_datetime AS VARCHAR) || CAST(dropoff_datetime AS VARCHAR)
                || CAST(total_amount AS VARCHAR) || CAST(passenger_count AS VARCHAR)) AS fact_id,
         vendor_id, trip_time_id, passenger_count, total_amount
  FROM keyed
),
dim_vendor AS (
  SELECT DISTINCT vendor_id, vendor_code, vendor_name, car_type FROM keyed
),
dim_trip_time AS (
  SELECT DISTINCT trip_time_id, pickup_datetime, pickup_month, pickup_hour, dropoff_datetime, dropoff_month, dropoff_hour
  FROM keyed
)
