WITH named AS (SELECT unnest([min(file_month), max(file_month)]) AS month FROM later_months)
SELECT
    date_id,
    pickup_year_month,
    count(*) AS fact_rows,
    count(*) AS distinct_keys,
    count(*) FILTER (is_valid_trip) AS valid_rows,
    sum(total_amount) FILTER (is_valid_trip) AS valid_billed
FROM labelled
WHERE in_month AND (edition = 2) = EXISTS (SELECT 1 FROM named WHERE month = file_month)
GROUP BY ALL
