SELECT
    measure,
    upper_limit::DOUBLE AS upper_limit,
    count(*) FILTER (value > upper_limit) AS flagged_trips,
    count(*) FILTER (value > upper_limit) / count(*) AS flagged_share,
    coalesce(sum(total_amount) FILTER (value > upper_limit), 0) AS flagged_billed,
    avg(value) FILTER (value <= upper_limit) AS mean_of_rest
FROM (
    SELECT
        'trip_duration_minutes' AS measure, trip_duration_minutes AS value, total_amount,
        unnest([60, 120, 180, 360, 720, 1440]) AS upper_limit
    FROM valid_trips
    UNION ALL
    SELECT 'trip_distance', trip_distance, total_amount, unnest([20, 30, 50, 100, 200, 1000]) FROM valid_trips
)
GROUP BY ALL
