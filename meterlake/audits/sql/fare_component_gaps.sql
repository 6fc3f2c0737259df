SELECT
    vendor_id,
    pickup_year_month,
    count(*) AS trips,
    count(*) FILTER (cents > 0) AS over_trips,
    count(*) FILTER (cents < 0) AS under_trips,
    sum(greatest(cents, 0))::BIGINT AS over_cents,
    sum(greatest(-cents, 0))::BIGINT AS under_cents
FROM (
    SELECT
        *,
        list_sum([
            0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            congestion_surcharge, airport_fee, cbd_congestion_fee
        ]) AS itemised,
        try_cast(round(100 * (total_amount - itemised)) AS BIGINT) AS cents
    FROM valid_trips
    WHERE total_amount IS NOT NULL
)
GROUP BY ALL
