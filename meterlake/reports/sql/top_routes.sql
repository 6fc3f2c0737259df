SELECT
    pickup_year_month,
    row_number() OVER (PARTITION BY pickup_year_month ORDER BY count(*) DESC, pu_location_id, do_location_id)::INT
        AS route_rank,
    pu_location_id,
    do_location_id,
    count(*) AS trips,
    coalesce(sum(valid_revenue), 0) AS valid_revenue,
    avg(trip_duration_minutes) AS avg_duration_minutes
FROM valid_trips
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pickup_year_month, pu_location_id, do_location_id
QUALIFY route_rank <= 10
