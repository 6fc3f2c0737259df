SELECT
    'yellow_tripdata_' || file_month || '.parquet' AS source_file,
    file_month AS source_year_month,
    CASE
        WHEN edition = 2 THEN 'loaded'
        WHEN file_month IN (SELECT file_month FROM later_months) THEN 'skipped'
        ELSE 'untouched'
    END AS action,
    count(*) AS row_count,
    sum(total_amount) AS billed_total
FROM delivered
GROUP BY file_month, edition
QUALIFY edition = min(edition) OVER (PARTITION BY file_month)
