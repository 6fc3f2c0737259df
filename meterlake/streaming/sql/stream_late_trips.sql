SELECT pickup_date, count(*) FILTER (in_month) AS on_time_trips, count(*) FILTER (NOT in_month) AS late_trips
FROM records
WHERE in_month OR (file_month || '-01')::DATE - pickup_date IN (1, 2, 3)
GROUP BY ALL
