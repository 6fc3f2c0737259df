SELECT *, trips / nullif(usual_trips, 0) AS ratio
FROM (
    SELECT
        date_day,
        dayname(date_day) AS day_of_week,
        count(pickup) AS trips,
        median(count(pickup)) OVER (
            PARTITION BY dayname(date_day) ORDER BY date_day ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING
        ) AS usual_trips
    FROM (
        SELECT unnest(generate_series(
            date_trunc('month', min(pickup_date))::TIMESTAMP, last_day(max(pickup_date))::TIMESTAMP, INTERVAL 1 DAY
        ))::DATE AS date_day
        FROM trips
    )
    LEFT JOIN trips ON pickup_date = date_day
    GROUP BY date_day
) AS days
WHERE abs(days.trips - usual_trips) > greatest(0.5 * usual_trips, 3 * sqrt(usual_trips + 1))
