SELECT unnest(['stg_trips', 'fct_trips']) AS object_name, count(*) AS row_count FROM trips
UNION ALL SELECT 'dim_date', count(DISTINCT pickup_date) FROM trips
UNION ALL SELECT 'dim_vendor', count(DISTINCT vendor_id) FROM trips
UNION ALL SELECT 'dim_payment_type', count(*) + 1 FROM payment_codes
UNION ALL SELECT 'mv_monthly_indicators', count(*) FROM indicators WHERE stage = 'stale'
