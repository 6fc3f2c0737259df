WITH tested AS (
    SELECT
        vendor_id,
        pickup_year_month,
        [
            dropoff IS NULL, dropoff < pickup, trip_distance < 0, total_amount < 0, rate_code_id NOT BETWEEN 1 AND 6,
            trip_seconds > 21600, trip_distance > 100, passenger_count = 0, trip_distance = 0 AND fare_amount > 0
        ]::INT[] AS outcomes
    FROM trips
)
SELECT
    vendor_id,
    pickup_year_month,
    rule_name,
    count(*) FILTER (fired = 1) AS hits,
    count(*) FILTER (fired = 1 AND list_sum(outcomes) = 1) AS sole_hits,
    avg(coalesce(fired, 0)) AS hit_rate
FROM (
    SELECT
        *,
        unnest(outcomes) AS fired,
        unnest([
            'missing_times', 'time_order', 'negative_distance', 'negative_total', 'rate_code',
            'long_duration', 'long_distance', 'no_passenger', 'zero_distance_fare'
        ]) AS rule_name
    FROM tested
)
GROUP BY ALL
