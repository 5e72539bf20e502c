WITH
-- include: trip_star
SELECT v.car_type, CAST(year(t.dropoff_datetime) AS INTEGER) AS dropoff_year, CAST(month(t.dropoff_datetime) AS INTEGER) AS dropoff_month,
       COUNT(*) AS trips, SUM(f.total_amount) AS total_amount
FROM fact_trip f JOIN dim_vendor v ON f.vendor_id = v.vendor_id JOIN dim_trip_time t ON f.trip_time_id = t.trip_time_id
GROUP BY 1, 2, 3
