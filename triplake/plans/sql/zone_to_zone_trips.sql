-- Distinct trips per pair of zones, joined with the opposite direction, and the lower median of positive durations.
WITH
-- include: street
, trips AS (
  SELECT DISTINCT * FROM street WHERE dropoff >= TIMESTAMP '2023-01-01' AND dropoff < TIMESTAMP '2023-06-01'
),
flows AS (
  SELECT PULocationID, DOLocationID, count(*) AS trips,
         quantile_disc(CASE WHEN dropoff > pickup THEN date_diff('second', pickup, dropoff) END, 0.5) AS median_seconds
  FROM trips GROUP BY ALL
)
SELECT f.PULocationID, f.DOLocationID, p.Zone AS pickup_zone, d.Zone AS dropoff_zone, f.trips,
       coalesce(b.trips, 0) AS return_trips, f.median_seconds
FROM flows f
LEFT JOIN flows b ON b.PULocationID = f.DOLocationID AND b.DOLocationID = f.PULocationID
LEFT JOIN taxi_zones p ON p.LocationID = f.PULocationID
LEFT JOIN taxi_zones d ON d.LocationID = f.DOLocationID
