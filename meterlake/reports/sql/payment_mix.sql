SELECT
    pickup_year_month,
    coalesce(code.payment_type, -1) AS payment_type_id,
    coalesce(code.payment_description, 'Unknown') AS payment_description,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_year_month) AS trip_share,
    sum(total_amount) AS billed_total,
    sum(tip_amount) FILTER (fare_amount > 0 AND tip_amount >= 0)
        / sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount >= 0) AS tip_rate
FROM valid_trips AS trip
LEFT JOIN payment_codes AS code ON code.payment_type = trip.payment_type AND code.payment_type != -1
GROUP BY 1, 2, 3
