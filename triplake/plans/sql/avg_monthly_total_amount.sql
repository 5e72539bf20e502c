WITH
-- include: trip_star
, monthly AS (
  SELECT SUM(f.total_amount) AS total
  FROM fact_trip f JOIN dim_vendor v ON f.vendor_id = v.vendor_id JOIN dim_trip_time t ON f.trip_time_id = t.trip_time_id
  WHERE v.car_type = 'yellow_taxi'
    AND t.dropoff_datetime >= TIMESTAMP '2023-01-01' AND t.dropoff_datetime < TIMESTAMP '2023-06-01'
  GROUP BY year(t.dropoff_datetime), month(t.dropoff_datetime)
)
SELECT 'R$ ' || format('{:,.2f}', round(CAST(AVG(total) AS DECIMAL(38, 9)), 2)) AS avg_monthly_total_amount FROM monthly
