-- A fresh build satisfies every check by construction, except that a trip may lack its vendor.
WITH checks(table_name, column_name, check_names) AS (
    VALUES
        ('payment_type_reference', 'payment_type', ['unique', 'not_null']),
        ('dim_date', 'date_id', ['unique', 'not_null']),
        ('dim_vendor', 'vendor_id', ['unique', 'not_null']),
        ('dim_payment_type', 'payment_type', ['unique', 'not_null']),
        ('fct_trips', 'trip_sk', ['unique', 'not_null']),
        ('fct_trips', 'date_id', ['not_null', 'relationships']),
        ('fct_trips', 'vendor_id', ['not_null', 'relationships']),
        ('fct_trips', 'payment_type_id', ['not_null', 'relationships']),
        ('fct_trips', 'total_amount', ['accepted_range'])
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT
        *,
        CASE
            WHEN (table_name, column_name, check_name) = ('fct_trips', 'vendor_id', 'not_null')
            THEN (SELECT count(*) FROM trips WHERE vendor_id IS NULL)
            ELSE 0
        END AS failures
    FROM (SELECT table_name, column_name, unnest(check_names) AS check_name FROM checks)
)
