WITH
editions AS (
    SELECT *, IF(edition = 1, -1, 1) AS side, IF(is_valid_payment IS NULL, -1, payment_type) AS payment_type_id
    FROM labelled
    WHERE in_month AND file_month IN (SELECT file_month FROM later_months)
),
silver_changes AS (
    SELECT * EXCLUDE (edition, side), sum(side) AS gained FROM editions GROUP BY ALL HAVING gained != 0
),
fact_changes AS (
    SELECT
        file_month, date_id, vendor_id, payment_type_id, pu_location_id, do_location_id, passenger_count,
        trip_distance, trip_duration_minutes, fare_amount, tip_amount, tolls_amount, total_amount,
        invalid_reason, anomaly_reason, sum(side) AS gained
    FROM editions GROUP BY ALL HAVING gained != 0
)
SELECT
    file_month AS year_month,
    file_month IN (SELECT file_month FROM silver_changes)
        AND file_month != (SELECT min(file_month) FROM later_months) AS silver_reloaded,
    file_month IN (SELECT file_month FROM fact_changes) AS fact_reloaded,
    count(*) AS bronze_rows,
    count(*) FILTER (in_month) AS silver_rows,
    count(*) FILTER (in_month) AS fact_rows,
    count(DISTINCT pickup_date) FILTER (in_month) AS dim_dates,
    count(*) FILTER (in_month AND is_valid_trip) AS indicator_trips,
    coalesce(sum(valid_revenue) FILTER (in_month AND is_valid_trip), 0) AS indicator_revenue
FROM current_records
GROUP BY file_month
