WITH calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS date_day
    FROM valid_trips
)
SELECT
    date_day,
    count(*) FILTER (pickup_date = date_day) AS total_trips,
    coalesce(sum(valid_revenue) FILTER (pickup_date = date_day), 0) AS total_valid_revenue,
    avg(total_amount) FILTER (pickup_date = date_day) AS avg_ticket,
    count(pickup) AS trips_7d,
    avg(total_amount) AS avg_ticket_7d
FROM calendar LEFT JOIN valid_trips ON pickup_date BETWEEN date_day - 6 AND date_day
GROUP BY date_day
