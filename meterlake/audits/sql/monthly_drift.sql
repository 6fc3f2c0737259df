WITH measured AS (
    UNPIVOT (
        SELECT date_trunc('month', pickup) AS month, total_amount, trip_distance, trip_duration_minutes FROM valid_trips
    )
    ON total_amount, trip_distance, trip_duration_minutes
    INTO NAME measure VALUE value
),
curves AS (
    SELECT
        measure,
        strftime(month, '%Y-%m') AS pickup_year_month,
        (sum(own::INT) OVER pair)::BIGINT AS value_count,
        (sum((NOT own)::INT) OVER pair)::BIGINT AS previous_count,
        sum(own::INT) OVER (pair ORDER BY value) AS own_so_far,
        sum((NOT own)::INT) OVER (pair ORDER BY value) AS previous_so_far
    FROM (
        SELECT *, true AS own FROM measured
        UNION ALL
        SELECT * REPLACE (month + INTERVAL 1 MONTH AS month), false FROM measured
    )
    WINDOW pair AS (PARTITION BY measure, month)
)
SELECT
    measure, pickup_year_month, value_count, previous_count,
    max(abs(own_so_far / value_count - previous_so_far / previous_count)) AS max_cdf_gap
FROM curves
WHERE value_count > 0 AND previous_count > 0
GROUP BY ALL
