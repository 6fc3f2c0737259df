SELECT
    location_id,
    hour_of_day,
    count(*) FILTER (change < 0) AS departures,
    count(*) FILTER (change > 0) AS arrivals,
    sum(change)::BIGINT AS net_arrivals,
    sum(sum(change)) OVER (PARTITION BY location_id ORDER BY hour_of_day)::BIGINT AS running_net
FROM (
    SELECT pu_location_id AS location_id, hour(pickup)::INT AS hour_of_day, -1 AS change FROM valid_trips
    UNION ALL
    SELECT do_location_id, hour(dropoff)::INT, 1 FROM valid_trips
)
WHERE location_id IS NOT NULL
GROUP BY location_id, hour_of_day
