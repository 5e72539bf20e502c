-- The number under way can only grow at midnight or at a pickup, so each of these moments of a day is tested.
WITH
-- include: street
, trips AS (
  SELECT DISTINCT car_type, VendorID, pickup, dropoff FROM street WHERE pickup < dropoff
),
days AS (
  SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-05-31', INTERVAL 1 DAY)) AS moment
),
moments AS (
  SELECT DISTINCT car_type, pickup AS moment FROM trips WHERE pickup >= TIMESTAMP '2023-01-01' AND pickup < TIMESTAMP '2023-06-01'
  UNION SELECT car_type, moment FROM days, (SELECT DISTINCT car_type FROM trips)
),
running AS (
  SELECT m.car_type, m.moment, count(*) AS n FROM moments m
  JOIN trips t ON t.car_type = m.car_type AND t.pickup <= m.moment AND m.moment < t.dropoff GROUP BY ALL
)
SELECT car_type, CAST(moment AS DATE) AS day, n AS peak_trips, moment AS peak_at FROM running
QUALIFY row_number() OVER (PARTITION BY car_type, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
