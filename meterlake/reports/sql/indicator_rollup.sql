SELECT
    ['vendor_month', 'vendor', 'month', 'total'][grouping(vendor_id, year_month) + 1] AS grain,
    vendor_id,
    year_month,
    count(*) AS total_trips,
    sum(valid_revenue) AS total_valid_revenue,
    avg(total_amount) AS avg_ticket,
    avg(trip_distance) AS avg_distance
FROM valid_trips
GROUP BY CUBE (vendor_id, year_month)
HAVING count(*) > 0
