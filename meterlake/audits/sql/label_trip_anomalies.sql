SELECT
    file_month, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, fare_amount,
    trip_duration_minutes, anomaly_reason, is_anomaly
FROM records
