SELECT
    column_name, file_month, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id,
    do_location_id, payment_type, total_amount
FROM (
    SELECT
        *,
        unnest([
            'vendor_id', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'pu_location_id', 'do_location_id',
            'payment_type', 'total_amount'
        ]) AS column_name,
        unnest([
            vendor_id IS NULL, pickup IS NULL, dropoff IS NULL, pu_location_id IS NULL, do_location_id IS NULL,
            payment_type IS NULL, total_amount IS NULL
        ]) AS is_missing
    FROM records
)
WHERE is_missing
