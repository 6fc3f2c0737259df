SELECT
    coalesce(file_month, 'all') AS pickup_year_month,
    count(*) AS total_rows,
    count(*) FILTER (
        tpep_dropoff_datetime >= tpep_pickup_datetime
        AND coalesce(trip_distance, 0) >= 0
        AND coalesce(total_amount, 0) >= 0
        AND coalesce(rate_code_id, 1) BETWEEN 1 AND 6
    ) AS valid_rows,
    count(*) FILTER (
        date_trunc('second', tpep_dropoff_datetime) > date_trunc('second', tpep_pickup_datetime) + INTERVAL 6 HOUR
        OR trip_distance > 100
        OR passenger_count = 0
        OR (trip_distance = 0 AND fare_amount > 0)
    ) AS anomaly_rows,
    count(*) FILTER (cbd_congestion_fee IS NULL) AS rows_without_cbd_fee
FROM (SELECT * FROM delivered WHERE edition = 1 UNION ALL BY NAME SELECT * FROM legacy_records)
WHERE strftime(tpep_pickup_datetime, '%Y-%m') = file_month
GROUP BY ROLLUP (file_month)
