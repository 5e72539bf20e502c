-- Declared raw columns of each trip table's fleet (staging files follow their fleet), against the
-- types DuckDB reads from the files, named as SQL types. Names match in any case.
WITH declared(table_name, column_name, declared_type) AS (VALUES
  ('yellow_taxi', 'VendorID', 'bigint'),
  ('yellow_taxi', 'tpep_pickup_datetime', 'timestamp_ntz'),
  ('yellow_taxi', 'tpep_dropoff_datetime', 'timestamp_ntz'),
  ('yellow_taxi', 'passenger_count', 'bigint'),
  ('yellow_taxi', 'trip_distance', 'double'),
  ('yellow_taxi', 'RatecodeID', 'bigint'),
  ('yellow_taxi', 'store_and_fwd_flag', 'string'),
  ('yellow_taxi', 'PULocationID', 'bigint'),
  ('yellow_taxi', 'DOLocationID', 'bigint'),
  ('yellow_taxi', 'payment_type', 'bigint'),
  ('yellow_taxi', 'fare_amount', 'double'),
  ('yellow_taxi', 'extra', 'double'),
  ('yellow_taxi', 'mta_tax', 'double'),
  ('yellow_taxi', 'tip_amount', 'double'),
  ('yellow_taxi', 'tolls_amount', 'double'),
  ('yellow_taxi', 'improvement_surcharge', 'double'),
  ('yellow_taxi', 'total_amount', 'double'),
  ('yellow_taxi', 'congestion_surcharge', 'double'),
  ('yellow_taxi', 'airport_fee', 'double'),
  ('yellow_taxi', 'cbd_congestion_fee', 'double'),
  ('yellow_taxi', '_rescued_data', 'string'),
  ('green_taxi', 'VendorID', 'bigint'),
  ('green_taxi', 'lpep_pickup_datetime', 'timestamp_ntz'),
  ('green_taxi', 'lpep_dropoff_datetime', 'timestamp_ntz'),
  ('green_taxi', 'store_and_fwd_flag', 'string'),
  ('green_taxi', 'RatecodeID', 'bigint'),
  ('green_taxi', 'PULocationID', 'bigint'),
  ('green_taxi', 'DOLocationID', 'bigint'),
  ('green_taxi', 'passenger_count', 'bigint'),
  ('green_taxi', 'trip_distance', 'double'),
  ('green_taxi', 'fare_amount', 'double'),
  ('green_taxi', 'extra', 'double'),
  ('green_taxi', 'mta_tax', 'double'),
  ('green_taxi', 'tip_amount', 'double'),
  ('green_taxi', 'tolls_amount', 'double'),
  ('green_taxi', 'ehail_flag', 'double'),
  ('green_taxi', 'improvement_surcharge', 'double'),
  ('green_taxi', 'total_amount', 'double'),
  ('green_taxi', 'payment_type', 'bigint'),
  ('green_taxi', 'trip_type', 'bigint'),
  ('green_taxi', 'congestion_surcharge', 'double'),
  ('green_taxi', 'cbd_congestion_fee', 'double'),
  ('green_taxi', '_rescued_data', 'string'),
  ('yellow_staging', 'VendorID', 'bigint'),
  ('yellow_staging', 'tpep_pickup_datetime', 'timestamp_ntz'),
  ('yellow_staging', 'tpep_dropoff_datetime', 'timestamp_ntz'),
  ('yellow_staging', 'passenger_count', 'bigint'),
  ('yellow_staging', 'trip_distance', 'double'),
  ('yellow_staging', 'RatecodeID', 'bigint'),
  ('yellow_staging', 'store_and_fwd_flag', 'string'),
  ('yellow_staging', 'PULocationID', 'bigint'),
  ('yellow_staging', 'DOLocationID', 'bigint'),
  ('yellow_staging', 'payment_type', 'bigint'),
  ('yellow_staging', 'fare_amount', 'double'),
  ('yellow_staging', 'extra', 'double'),
  ('yellow_staging', 'mta_tax', 'double'),
  ('yellow_staging', 'tip_amount', 'double'),
  ('yellow_staging', 'tolls_amount', 'double'),
  ('yellow_staging', 'improvement_surcharge', 'double'),
  ('yellow_staging', 'total_amount', 'double'),
  ('yellow_staging', 'congestion_surcharge', 'double'),
  ('yellow_staging', 'airport_fee', 'double'),
  ('yellow_staging', 'cbd_congestion_fee', 'double'),
  ('yellow_staging', '_rescued_data', 'string'),
  ('green_staging', 'VendorID', 'bigint'),
  ('green_staging', 'lpep_pickup_datetime', 'timestamp_ntz'),
  ('green_staging', 'lpep_dropoff_datetime', 'timestamp_ntz'),
  ('green_staging', 'store_and_fwd_flag', 'string'),
  ('green_staging', 'RatecodeID', 'bigint'),
  ('green_staging', 'PULocationID', 'bigint'),
  ('green_staging', 'DOLocationID', 'bigint'),
  ('green_staging', 'passenger_count', 'bigint'),
  ('green_staging', 'trip_distance', 'double'),
  ('green_staging', 'fare_amount', 'double'),
  ('green_staging', 'extra', 'double'),
  ('green_staging', 'mta_tax', 'double'),
  ('green_staging', 'tip_amount', 'double'),
  ('green_staging', 'tolls_amount', 'double'),
  ('green_staging', 'ehail_flag', 'double'),
  ('green_staging', 'improvement_surcharge', 'double'),
  ('green_staging', 'total_amount', 'double'),
  ('green_staging', 'payment_type', 'bigint'),
  ('green_staging', 'trip_type', 'bigint'),
  ('green_staging', 'congestion_surcharge', 'double'),
  ('green_staging', 'cbd_congestion_fee', 'double'),
  ('green_staging', '_rescued_data', 'string'),
  ('fhv_trips', 'dispatching_base_num', 'string'),
  ('fhv_trips', 'pickup_datetime', 'timestamp_ntz'),
  ('fhv_trips', 'dropOff_datetime', 'timestamp_ntz'),
  ('fhv_trips', 'PULocationID', 'bigint'),
  ('fhv_trips', 'DOLocationID', 'bigint'),
  ('fhv_trips', 'SR_Flag', 'bigint'),
  ('fhv_trips', 'Affiliated_base_number', 'string'),
  ('fhv_trips', '_rescued_data', 'string'),
  ('fhvhv_trips', 'hvfhs_license_num', 'string'),
  ('fhvhv_trips', 'dispatching_base_num', 'string'),
  ('fhvhv_trips', 'originating_base_num', 'string'),
  ('fhvhv_trips', 'request_datetime', 'timestamp_ntz'),
  ('fhvhv_trips', 'on_scene_datetime', 'timestamp_ntz'),
  ('fhvhv_trips', 'pickup_datetime', 'timestamp_ntz'),
  ('fhvhv_trips', 'dropoff_datetime', 'timestamp_ntz'),
  ('fhvhv_trips', 'PULocationID', 'bigint'),
  ('fhvhv_trips', 'DOLocationID', 'bigint'),
  ('fhvhv_trips', 'trip_miles', 'double'),
  ('fhvhv_trips', 'trip_time', 'bigint'),
  ('fhvhv_trips', 'base_passenger_fare', 'double'),
  ('fhvhv_trips', 'tolls', 'double'),
  ('fhvhv_trips', 'bcf', 'double'),
  ('fhvhv_trips', 'sales_tax', 'double'),
  ('fhvhv_trips', 'congestion_surcharge', 'double'),
  ('fhvhv_trips', 'airport_fee', 'double'),
  ('fhvhv_trips', 'tips', 'double'),
  ('fhvhv_trips', 'driver_pay', 'double'),
  ('fhvhv_trips', 'shared_request_flag', 'string'),
  ('fhvhv_trips', 'shared_match_flag', 'string'),
  ('fhvhv_trips', 'access_a_ride_flag', 'string'),
  ('fhvhv_trips', 'wav_request_flag', 'string'),
  ('fhvhv_trips', 'wav_match_flag', 'string'),
  ('fhvhv_trips', 'cbd_congestion_fee', 'double'),
  ('fhvhv_trips', '_rescued_data', 'string')
), stored AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS stored_type
  FROM information_schema.columns
  WHERE table_name IN ('yellow_taxi', 'green_taxi', 'yellow_staging', 'green_staging', 'fhv_trips', 'fhvhv_trips')
)
SELECT coalesce(d.table_name, s.table_name) AS table_name, coalesce(d.column_name, s.column_name) AS column_name,
       d.declared_type, s.stored_type
FROM declared d FULL OUTER JOIN stored s
  ON d.table_name = s.table_name AND lower(d.column_name) = lower(s.column_name)
WHERE d.declared_type IS DISTINCT FROM s.stored_type
