SELECT
    pickup_year_month,
    count(*) AS misfiled_rows,
    count(*) FILTER (is_lost) AS lost_rows,
    count(*) FILTER (is_lost AND is_valid_trip) AS lost_valid_trips,
    coalesce(sum(total_amount) FILTER (is_lost AND is_valid_trip), 0) AS lost_billed
FROM (
    SELECT misfiled.*, home.pickup IS NULL AS is_lost
    FROM (SELECT * FROM records WHERE pickup_year_month != file_month) AS misfiled
    LEFT JOIN (
        SELECT DISTINCT
            vendor_id, pickup, dropoff, pu_location_id, do_location_id,
            payment_type, passenger_count, trip_distance, total_amount
        FROM trips
    ) AS home
        ON home.pickup = misfiled.pickup
        AND home.vendor_id IS NOT DISTINCT FROM misfiled.vendor_id
        AND home.dropoff IS NOT DISTINCT FROM misfiled.dropoff
        AND home.pu_location_id IS NOT DISTINCT FROM misfiled.pu_location_id
        AND home.do_location_id IS NOT DISTINCT FROM misfiled.do_location_id
        AND home.payment_type IS NOT DISTINCT FROM misfiled.payment_type
        AND home.passenger_count IS NOT DISTINCT FROM misfiled.passenger_count
        AND home.trip_distance IS NOT DISTINCT FROM misfiled.trip_distance
        AND home.total_amount IS NOT DISTINCT FROM misfiled.total_amount
)
GROUP BY ALL
