WITH undone AS (SELECT min(file_month) AS earliest, max(file_month) AS latest FROM later_months),
months AS (
    SELECT
        file_month,
        coalesce(bool_or(file_month IN (earliest, latest)), false) AS is_undone,
        CASE WHEN NOT is_undone THEN 'untouched' WHEN min(edition) = 1 THEN 'restored' ELSE 'removed' END AS action,
        CASE WHEN is_undone THEN 1 ELSE max(edition) END AS held
    FROM delivered, undone
    GROUP BY file_month
)
SELECT
    months.file_month AS year_month,
    action,
    count(edition) AS bronze_rows,
    count(*) FILTER (in_month) AS silver_rows,
    count(*) FILTER (in_month) AS fact_rows,
    count(DISTINCT pickup_date) FILTER (in_month) AS dim_dates,
    count(*) FILTER (in_month AND is_valid_trip) AS indicator_trips,
    coalesce(sum(valid_revenue) FILTER (in_month AND is_valid_trip), 0) AS indicator_revenue
FROM months LEFT JOIN labelled ON months.file_month = labelled.file_month AND edition = held
GROUP BY months.file_month, action
