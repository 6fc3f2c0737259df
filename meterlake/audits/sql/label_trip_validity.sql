SELECT
    file_month, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount, rate_code_id,
    invalid_reason, is_valid_trip
FROM records
