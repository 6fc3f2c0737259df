SELECT
    vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, rate_code_id,
    store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
    pickup_date, pickup_year_month, trip_duration_minutes, is_valid_payment, valid_revenue,
    is_valid_trip, invalid_reason, is_anomaly, anomaly_reason
FROM trips
