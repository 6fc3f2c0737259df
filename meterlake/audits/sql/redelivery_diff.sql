SELECT
    file_month,
    vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, rate_code_id,
    store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
    count(*) FILTER (edition = 1) AS old_copies,
    count(*) FILTER (edition = 2) AS new_copies
FROM delivered
WHERE file_month IN (SELECT file_month FROM raw_trips INTERSECT SELECT file_month FROM later_months)
GROUP BY ALL
HAVING old_copies != new_copies
