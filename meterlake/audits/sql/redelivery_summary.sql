WITH
old AS (
    SELECT * EXCLUDE (edition) FROM delivered WHERE edition = 1 AND file_month IN (SELECT file_month FROM later_months)
),
new AS (
    SELECT * EXCLUDE (edition) FROM delivered WHERE edition = 2 AND file_month IN (SELECT file_month FROM raw_trips)
),
changes AS (
    SELECT -1 AS side, * FROM (FROM old EXCEPT ALL FROM new)
    UNION ALL
    SELECT 1, * FROM (FROM new EXCEPT ALL FROM old)
),
numbered AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (PARTITION BY ride, side) AS position,
        min(version) OVER (PARTITION BY ride, side) = max(version) OVER (PARTITION BY ride, side) AS is_only_version
    FROM (
        SELECT
            *,
            dense_rank() OVER (
                ORDER BY file_month, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
                    pu_location_id, do_location_id
            ) AS ride,
            dense_rank() OVER (ORDER BY changes) AS version
        FROM changes
    )
)
SELECT
    coalesce(a.file_month, b.file_month) AS file_month,
    CASE WHEN b.side IS NULL THEN 'withdrawn' WHEN a.side IS NULL THEN 'added' ELSE 'amended' END AS change,
    CASE WHEN a.side != b.side THEN concat_ws(', ',
        IF(a.passenger_count IS DISTINCT FROM b.passenger_count, 'passenger_count', NULL),
        IF(a.trip_distance IS DISTINCT FROM b.trip_distance, 'trip_distance', NULL),
        IF(a.rate_code_id IS DISTINCT FROM b.rate_code_id, 'rate_code_id', NULL),
        IF(a.store_and_fwd_flag IS DISTINCT FROM b.store_and_fwd_flag, 'store_and_fwd_flag', NULL),
        IF(a.payment_type IS DISTINCT FROM b.payment_type, 'payment_type', NULL),
        IF(a.fare_amount IS DISTINCT FROM b.fare_amount, 'fare_amount', NULL),
        IF(a.extra IS DISTINCT FROM b.extra, 'extra', NULL),
        IF(a.mta_tax IS DISTINCT FROM b.mta_tax, 'mta_tax', NULL),
        IF(a.tip_amount IS DISTINCT FROM b.tip_amount, 'tip_amount', NULL),
        IF(a.tolls_amount IS DISTINCT FROM b.tolls_amount, 'tolls_amount', NULL),
        IF(a.improvement_surcharge IS DISTINCT FROM b.improvement_surcharge, 'improvement_surcharge', NULL),
        IF(a.total_amount IS DISTINCT FROM b.total_amount, 'total_amount', NULL),
        IF(a.congestion_surcharge IS DISTINCT FROM b.congestion_surcharge, 'congestion_surcharge', NULL),
        IF(a.airport_fee IS DISTINCT FROM b.airport_fee, 'airport_fee', NULL),
        IF(a.cbd_congestion_fee IS DISTINCT FROM b.cbd_congestion_fee, 'cbd_congestion_fee', NULL)
    ) END AS changed_columns,
    count(*) AS records,
    sum(coalesce(b.total_amount, 0) - coalesce(a.total_amount, 0)) AS billed_change
FROM (SELECT *, IF(is_only_version, position, NULL) AS pair FROM numbered WHERE side = -1) AS a
FULL JOIN (SELECT *, IF(is_only_version, position, NULL) AS pair FROM numbered WHERE side = 1) AS b
    ON a.ride = b.ride AND a.pair = b.pair
GROUP BY ALL
