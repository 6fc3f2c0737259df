WITH buckets AS (
    SELECT DISTINCT
        file_month,
        unnest(['out_of_month', 'invalid_trip', 'unlisted_payment', 'invalid_payment', 'valid_revenue']) AS bucket
    FROM raw_trips
),
placed AS (
    SELECT
        *,
        CASE
            WHEN NOT in_month THEN 'out_of_month'
            WHEN NOT is_valid_trip THEN 'invalid_trip'
            WHEN is_valid_payment THEN 'valid_revenue'
            WHEN NOT is_valid_payment THEN 'invalid_payment'
            ELSE 'unlisted_payment'
        END AS bucket
    FROM records
)
SELECT file_month, bucket, count(edition) AS row_count, coalesce(sum(total_amount), 0) AS amount
FROM buckets LEFT JOIN placed USING (file_month, bucket)
GROUP BY ALL
