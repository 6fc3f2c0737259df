SELECT
    file_month,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (value = 0) AS zero_count,
    count(*) FILTER (value < 0) AS negative_count,
    count(DISTINCT value) AS distinct_count,
    min(value) AS min_value,
    max(value) AS max_value
FROM (
    SELECT
        file_month,
        COLUMNS(* EXCLUDE (file_month, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag))::DOUBLE
    FROM raw_trips
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
GROUP BY ALL
