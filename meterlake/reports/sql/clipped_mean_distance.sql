WITH RECURSIVE clipping AS (
    SELECT vendor_id, year_month, list(trip_distance) AS kept, 0 AS step
    FROM valid_trips
    WHERE isfinite(trip_distance)
    GROUP BY ALL
    UNION ALL
    SELECT vendor_id, year_month, within, step + 1
    FROM (
        SELECT *, list_filter(kept, lambda value: abs(value - mean) <= 5 * deviation) AS within
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM clipping)
        WHERE deviation > 0
    )
    WHERE len(within) < len(kept)
)
SELECT
    vendor_id,
    year_month,
    max(len(kept)) AS value_count,
    arg_min(list_avg(kept), step) AS raw_mean,
    min(len(kept)) AS kept_count,
    arg_max(list_avg(kept), step) AS clipped_mean,
    max(step) AS rounds
FROM clipping
GROUP BY ALL
