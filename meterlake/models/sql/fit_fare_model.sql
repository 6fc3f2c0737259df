WITH metered AS (
    SELECT pickup_year_month, trip_distance AS miles, trip_duration_minutes AS minutes, fare_amount AS fare
    FROM valid_trips
    WHERE rate_code_id = 1 AND fare > 0 AND miles > 0 AND miles < 100 AND minutes > 0 AND minutes < 360
),
-- Each slope is that of the fare on the part of its variable which the other does not explain.
isolated AS (
    SELECT
        *,
        miles - minutes * regr_slope(miles, minutes) OVER month AS own_miles,
        minutes - miles * regr_slope(minutes, miles) OVER month AS own_minutes,
        abs(corr(miles, minutes) OVER month) < 1 - 1e-12 AS is_unique
    FROM metered
    WINDOW month AS (PARTITION BY pickup_year_month)
),
sloped AS (
    SELECT
        *,
        regr_slope(fare, own_miles) FILTER (is_unique) OVER month AS per_mile,
        regr_slope(fare, own_minutes) FILTER (is_unique) OVER month AS per_minute
    FROM isolated
    WINDOW month AS (PARTITION BY pickup_year_month)
)
SELECT
    pickup_year_month,
    count(*) AS trips,
    avg(fare - per_mile * miles - per_minute * minutes) AS base_fare,
    any_value(per_mile) AS per_mile,
    any_value(per_minute) AS per_minute,
    stddev_pop(fare - per_mile * miles - per_minute * minutes) AS rmse
FROM sloped
GROUP BY pickup_year_month
