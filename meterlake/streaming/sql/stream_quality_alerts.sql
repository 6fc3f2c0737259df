SELECT
    vendor_id,
    time_bucket(INTERVAL 6 HOUR, pickup) - to_hours(hours_back) AS window_start,
    count(*) AS trips,
    count(*) FILTER (NOT is_valid_trip) AS invalid_trips,
    invalid_trips / count(*) AS invalid_share
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM trips)
GROUP BY 1, 2
HAVING count(*) >= 10 AND 5 * invalid_trips > count(*)
