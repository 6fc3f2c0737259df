SELECT
    pickup_year_month,
    count(*) AS total_rows,
    count(*) FILTER (is_valid_trip) AS valid_rows,
    count(*) FILTER (is_anomaly) AS anomaly_rows,
    sum(valid_revenue) AS valid_revenue
FROM current_trips
GROUP BY ALL
