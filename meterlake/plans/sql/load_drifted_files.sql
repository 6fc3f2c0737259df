SELECT
    vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, rate_code_id,
    store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
    'yellow_tripdata_' || file_month || '.parquet' AS source_file, file_month AS source_year_month
FROM (SELECT * FROM records UNION ALL BY NAME SELECT * FROM legacy_records)
