SELECT
    file_month,
    pickup_year_month,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS share_of_file,
    date_diff('month', min(pickup_date), (file_month || '-01')::DATE)::INT AS months_late,
    coalesce(pickup_year_month IN (SELECT file_month FROM raw_trips), false) AS home_file_held
FROM records
GROUP BY file_month, pickup_year_month
QUALIFY pickup_year_month IS DISTINCT FROM file_month
