SELECT vendor_id, year_month, count(*) AS fact_rows, count(*) FILTER (is_valid_trip) AS indicator_trips
FROM current_trips
WHERE file_month IS DISTINCT FROM (SELECT min(file_month) FROM raw_trips)
GROUP BY ALL
