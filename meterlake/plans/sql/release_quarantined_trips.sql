WITH routed AS (
    SELECT
        file_month,
        total_amount,
        CASE WHEN pickup IS NULL THEN 'no_pickup' WHEN NOT in_month THEN 'wrong_month' END AS misplaced,
        coalesce(misplaced, CASE
            WHEN NOT is_valid_trip THEN 'invalid'
            WHEN is_anomaly THEN 'review'
        END, 'clean') AS was,
        coalesce(misplaced, CASE
            WHEN dropoff IS NULL OR dropoff < pickup OR trip_distance < 0 OR total_amount < 0
                OR rate_code_id NOT IN (1, 2, 3, 4, 5, 6, 99) THEN 'invalid'
            WHEN trip_duration_minutes > 720 OR trip_distance > 200 OR passenger_count = 0
                OR (trip_distance = 0 AND fare_amount > 0) THEN 'review'
        END, 'clean') AS becomes
    FROM records
)
SELECT
    file_month,
    destination,
    count(*) FILTER (destination = was) AS rows_before,
    count(*) FILTER (destination != 'clean' AND becomes = 'clean') AS rows_released,
    count(*) FILTER (destination = becomes) AS rows_after,
    coalesce(sum(total_amount) FILTER (destination = becomes), 0) AS billed_after
FROM (SELECT *, unnest(list_distinct([was, becomes])) AS destination FROM routed)
GROUP BY ALL
