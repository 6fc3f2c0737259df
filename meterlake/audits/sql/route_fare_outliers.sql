SELECT
    vendor_id, tpep_pickup_datetime, pu_location_id, do_location_id, fare_amount,
    count(*) OVER route AS route_trips,
    median(fare_amount) OVER route AS route_median
FROM valid_trips
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND fare_amount > 0
WINDOW route AS (PARTITION BY pu_location_id, do_location_id)
QUALIFY route_trips >= 3 AND fare_amount - 2 * route_median > 0.005
