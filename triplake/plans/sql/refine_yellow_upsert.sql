-- Periods merge in file-date order and a later period's row replaces a stored key, so each key
-- keeps its row from the latest file holding it (within a file: largest amount, most passengers).
SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime FROM (
  SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime
                               ORDER BY source_file DESC, total_amount DESC NULLS LAST,
                                        passenger_count DESC NULLS LAST) AS rn
  FROM yellow_taxi) WHERE rn = 1
