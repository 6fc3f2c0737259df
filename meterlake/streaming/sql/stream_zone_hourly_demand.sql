SELECT
    pu_location_id,
    date_trunc('hour', pickup) AS hour_start,
    count(*) AS trips,
    coalesce(sum(passenger_count) FILTER (passenger_count > 0), 0)::BIGINT AS passengers,
    coalesce(sum(valid_revenue), 0) AS valid_revenue
FROM valid_trips
GROUP BY ALL
