SELECT
    vendor_id,
    year_month,
    sum(total_amount) AS reported_revenue,
    coalesce(sum(total_amount) FILTER (position <= reversals), 0) AS reversed_revenue,
    coalesce(sum(total_amount) FILTER (position > reversals + 1), 0) AS repeated_revenue,
    coalesce(sum(total_amount) FILTER (position = reversals + 1), 0) AS net_revenue
FROM (
    SELECT
        *,
        sum(IF(total_amount < 0, 1, 0)) OVER ride AS reversals,
        row_number() OVER (ride ORDER BY is_counted DESC) AS position
    FROM (SELECT *, coalesce(is_valid_trip AND valid_revenue > 0, false) AS is_counted FROM trips)
    WINDOW ride AS (PARTITION BY vendor_id, pickup, dropoff, pu_location_id, do_location_id, abs(total_amount))
)
WHERE is_counted
GROUP BY ALL
