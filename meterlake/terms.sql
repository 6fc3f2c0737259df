WITH
-- Every row of the first editions (edition 1) and of the finished later files (edition 2), as delivered.
delivered AS NOT MATERIALIZED (
    SELECT * RENAME (
        VendorID AS vendor_id, RatecodeID AS rate_code_id, PULocationID AS pu_location_id,
        DOLocationID AS do_location_id, Airport_fee AS airport_fee
    )
    FROM (
        SELECT *, 1 AS edition FROM raw_trips
        UNION ALL
        SELECT * EXCLUDE (is_complete), 2 FROM incoming_trips WHERE is_complete
    )
),
-- Those rows with all the derived columns of silver, before any filter.
labelled AS NOT MATERIALIZED (
    SELECT
        delivered.* REPLACE (nullif(store_and_fwd_flag, '') AS store_and_fwd_flag),
        tpep_pickup_datetime AS pickup,
        tpep_dropoff_datetime AS dropoff,
        pickup::DATE AS pickup_date,
        strftime(pickup, '%Y-%m') AS pickup_year_month,
        strftime(pickup, '%Y%m')::INT AS year_month,
        strftime(pickup, '%Y%m%d')::INT AS date_id,
        coalesce(pickup_year_month = file_month, false) AS in_month,
        date_diff('second', date_trunc('second', pickup), date_trunc('second', dropoff)) AS trip_seconds,
        trip_seconds / 60 AS trip_duration_minutes,
        is_valid_payment,
        CASE WHEN is_valid_payment THEN total_amount ELSE 0 END AS valid_revenue,
        nullif(concat_ws(', ',
            CASE WHEN pickup IS NULL OR dropoff IS NULL THEN 'datas de embarque/desembarque ausentes' END,
            CASE WHEN dropoff < pickup THEN 'desembarque anterior ao embarque' END,
            CASE WHEN trip_distance < 0 THEN 'distância negativa' END,
            CASE WHEN total_amount < 0 THEN 'valor total negativo' END,
            CASE WHEN rate_code_id NOT BETWEEN 1 AND 6 THEN 'tipo de tarifa fora do dicionário' END
        ), '') AS invalid_reason,
        invalid_reason IS NULL AS is_valid_trip,
        nullif(concat_ws(', ',
            CASE WHEN trip_duration_minutes > 360 THEN 'duração acima de 6 horas' END,
            CASE WHEN trip_distance > 100 THEN 'distância acima de 100 milhas' END,
            CASE WHEN passenger_count = 0 THEN 'sem passageiro registrado' END,
            CASE WHEN trip_distance = 0 AND fare_amount > 0 THEN 'distância zero com tarifa cobrada' END
        ), '') AS anomaly_reason,
        anomaly_reason IS NOT NULL AS is_anomaly
    FROM delivered LEFT JOIN payment_codes USING (payment_type)
),
records AS NOT MATERIALIZED (SELECT * FROM labelled WHERE edition = 1),
trips AS NOT MATERIALIZED (SELECT * FROM records WHERE in_month),
valid_trips AS NOT MATERIALIZED (SELECT * FROM trips WHERE is_valid_trip),
later_months AS (SELECT DISTINCT file_month FROM incoming_trips WHERE is_complete),
-- The rows of each month's latest edition.
current_records AS NOT MATERIALIZED (
    SELECT * FROM labelled WHERE edition = 2 OR file_month NOT IN (SELECT file_month FROM later_months)
),
current_trips AS NOT MATERIALIZED (SELECT * FROM current_records WHERE in_month),
-- The indicators of the first editions ('stale') and of the latest ones ('fresh').
indicators AS NOT MATERIALIZED (
    SELECT
        stage, vendor_id, year_month, count(*) AS total_trips, sum(valid_revenue) AS total_valid_revenue,
        avg(total_amount) AS avg_ticket, avg(trip_distance) AS avg_distance
    FROM (SELECT 'stale' AS stage, * FROM trips UNION ALL SELECT 'fresh', * FROM current_trips)
    WHERE is_valid_trip
    GROUP BY ALL
),
-- The rows of the old-layout files that no current file supersedes and whose integers all fit.
legacy_records AS NOT MATERIALIZED (
    SELECT
        * EXCLUDE (VendorID, RatecodeID, PULocationID, DOLocationID, meter_note)
        REPLACE (
            try_cast(passenger_count AS BIGINT) AS passenger_count,
            nullif(store_and_fwd_flag, '') AS store_and_fwd_flag
        ),
        try_cast(VendorID AS INT) AS vendor_id,
        try_cast(RatecodeID AS BIGINT) AS rate_code_id,
        try_cast(PULocationID AS INT) AS pu_location_id,
        try_cast(DOLocationID AS INT) AS do_location_id
    FROM legacy_trips
    WHERE file_month NOT IN (
        SELECT file_month FROM raw_trips
        UNION
        SELECT file_month
        FROM (
            SELECT
                file_month,
                unnest([VendorID, PULocationID, DOLocationID, passenger_count, RatecodeID]) AS value,
                unnest([2 ** 31, 2 ** 31, 2 ** 31, 2 ** 63, 2 ** 63]) AS bound
            FROM legacy_trips
        )
        WHERE NOT isnan(value) AND (value != trunc(value) OR value < -bound OR value >= bound)
    )
),
edit_batches AS (
    SELECT
        batch_id,
        count(*) AS offered_rows,
        count(*) FILTER (payment_type IS NULL OR payment_description IS NULL OR is_valid_payment IS NULL) AS null_rows,
        count(DISTINCT payment_type) FILTER (copies > 1) AS repeated_keys
    FROM (SELECT *, count(*) OVER (PARTITION BY batch_id, payment_type) AS copies FROM payment_code_edits)
    GROUP BY batch_id
),
-- The payment lookup after all its acceptable batches of edits.
edited_codes AS (
    SELECT * EXCLUDE (batch_id)
    FROM (
        SELECT * FROM payment_code_edits
        WHERE batch_id IN (SELECT batch_id FROM edit_batches WHERE null_rows = 0 AND repeated_keys = 0)
        UNION ALL BY NAME
        SELECT * FROM payment_codes
    )
    QUALIFY row_number() OVER (PARTITION BY payment_type ORDER BY batch_id DESC NULLS LAST) = 1
)
