WITH
-- include: trip_star
SELECT f.fact_id, f.vendor_id, f.trip_time_id, f.passenger_count, f.total_amount, v.vendor_code, v.vendor_name,
       v.car_type, t.pickup_datetime, t.pickup_month, t.pickup_hour, t.dropoff_datetime, t.dropoff_month, t.dropoff_hour
FROM fact_trip f JOIN dim_vendor v ON f.vendor_id = v.vendor_id JOIN dim_trip_time t ON f.trip_time_id = t.trip_time_id
