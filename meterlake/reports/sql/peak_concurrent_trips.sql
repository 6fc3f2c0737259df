WITH events AS (
    SELECT unnest([pickup, dropoff, date_trunc('day', dropoff)]) AS instant, unnest([1, -1, 0]) AS change
    FROM valid_trips
    WHERE trip_seconds <= 21600
),
levels AS (
    SELECT instant::DATE AS date_day, sum(change) OVER (ORDER BY instant)::BIGINT AS peak_trips, instant AS peak_at
    FROM events
)
SELECT *
FROM levels
WHERE peak_trips > 0
QUALIFY row_number() OVER (PARTITION BY date_day ORDER BY peak_trips DESC, peak_at) = 1
