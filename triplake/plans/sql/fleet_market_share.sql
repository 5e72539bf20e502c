-- Distinct trips of all four fleets per dropoff month and pickup borough.
WITH
-- include: street
, trips AS (
  SELECT car_type, dropoff, PULocationID FROM (SELECT DISTINCT car_type, VendorID, pickup, dropoff, PULocationID FROM street)
  UNION ALL SELECT 'fhv', dropOff_datetime, PULocationID FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM fhv_trips)
  UNION ALL SELECT 'fhvhv', dropoff_datetime, PULocationID FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM fhvhv_trips)
),
counts AS (
  SELECT CAST(month(dropoff) AS INTEGER) AS dropoff_month, Borough AS borough, car_type, count(*) AS trips
  FROM trips LEFT JOIN taxi_zones ON LocationID = PULocationID
  WHERE dropoff >= TIMESTAMP '2023-01-01' AND dropoff < TIMESTAMP '2023-06-01' GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY dropoff_month, borough) AS share FROM counts
