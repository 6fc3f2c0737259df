SELECT
    dayname(pickup) AS day_of_week,
    hour(pickup)::INT AS pickup_hour,
    isodow(pickup) > 5 AS is_weekend,
    count(*) AS trips,
    avg(total_amount) AS avg_ticket,
    avg(trip_duration_minutes) AS avg_duration_minutes,
    sum(trip_distance) FILTER (trip_distance > 0 AND trip_seconds > 0)
        / sum(trip_seconds / 3600) FILTER (trip_distance > 0 AND trip_seconds > 0) AS speed_mph
FROM valid_trips
WHERE NOT is_anomaly
GROUP BY ALL
