SELECT *, null_rows = 0 AND repeated_keys = 0 AS accepted
FROM (
    SELECT
        'silver_filtered' AS attempt, file_month AS batch, count(*) FILTER (in_month) AS offered_rows,
        0 AS null_rows, 0 AS repeated_keys
    FROM records
    GROUP BY file_month
    UNION ALL
    SELECT 'silver_unfiltered', file_month, count(*), count(*) - count(pickup), 0 FROM records GROUP BY file_month
    UNION ALL
    SELECT 'lookup', batch_id::VARCHAR, offered_rows, null_rows, repeated_keys FROM edit_batches
)
