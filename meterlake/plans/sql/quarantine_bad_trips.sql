SELECT
    file_month,
    CASE
        WHEN pickup IS NULL THEN 'no_pickup'
        WHEN NOT in_month THEN 'wrong_month'
        WHEN NOT is_valid_trip THEN 'invalid'
        WHEN is_anomaly THEN 'review'
        ELSE 'clean'
    END AS destination,
    count(*) AS row_count,
    min(pickup) AS first_pickup,
    max(pickup) AS last_pickup
FROM records
GROUP BY ALL
