SELECT
    file_month AS year_month,
    edition,
    count(*) FILTER (in_month) AS silver_rows,
    count(*) FILTER (in_month AND is_valid_trip) AS indicator_trips,
    coalesce(sum(valid_revenue) FILTER (in_month AND is_valid_trip), 0) AS indicator_revenue
FROM current_records
GROUP BY file_month, edition
