WITH months AS (SELECT * FROM indicators WHERE stage = 'stale')
SELECT
    vendor_id,
    year_month,
    total_trips,
    total_trips / (SELECT sum(total_trips) FROM months WHERE year_month = this.year_month) AS trip_share,
    (SELECT count(*)::INT + 1 FROM months WHERE year_month = this.year_month AND total_trips > this.total_trips)
        AS trip_rank,
    total_trips / (
        SELECT total_trips FROM months
        WHERE vendor_id IS NOT DISTINCT FROM this.vendor_id
            AND year_month = this.year_month - CASE WHEN this.year_month % 100 = 1 THEN 89 ELSE 1 END
    ) AS growth_ratio,
    (
        SELECT coalesce(sum(total_valid_revenue), 0) FROM months
        WHERE vendor_id IS NOT DISTINCT FROM this.vendor_id
            AND year_month BETWEEN this.year_month // 100 * 100 AND this.year_month
    ) AS revenue_to_date
FROM months AS this
