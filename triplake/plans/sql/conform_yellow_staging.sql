SELECT CAST(VendorID AS BIGINT) AS VendorID, CAST(trunc(passenger_count) AS BIGINT) AS passenger_count,
       CAST(total_amount AS DOUBLE) AS total_amount, tpep_pickup_datetime, tpep_dropoff_datetime
FROM yellow_staging
