WITH used AS (
    SELECT
        edition,
        file_month,
        unnest(['date_id', 'vendor_id', 'payment_type']) AS column_name,
        unnest([date_id, vendor_id, payment_type]) AS orphan_value
    FROM labelled
    WHERE in_month
),
known AS (
    SELECT column_name, orphan_value FROM used WHERE edition = 1 AND column_name != 'payment_type'
    UNION SELECT 'payment_type', payment_type FROM payment_codes
    UNION SELECT 'payment_type', -1
)
SELECT column_name, orphan_value, count(*) AS orphan_rows, min(file_month) AS first_month
FROM used ANTI JOIN known USING (column_name, orphan_value)
WHERE edition = 2 AND orphan_value IS NOT NULL
GROUP BY ALL
