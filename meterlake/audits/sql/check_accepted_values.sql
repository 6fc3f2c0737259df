SELECT column_name, bad_value, count(*) AS row_count, min(file_month) AS first_month, max(file_month) AS last_month
FROM (
    SELECT 'vendor_id' AS column_name, vendor_id::VARCHAR AS bad_value, file_month
    FROM records WHERE vendor_id NOT IN (1, 2, 6, 7)
    UNION ALL
    SELECT 'rate_code_id', rate_code_id::VARCHAR, file_month FROM records WHERE rate_code_id NOT BETWEEN 1 AND 6
    UNION ALL
    SELECT 'store_and_fwd_flag', store_and_fwd_flag, file_month FROM records WHERE store_and_fwd_flag NOT IN ('Y', 'N')
)
GROUP BY ALL
