SELECT
    vendor_id,
    year_month,
    count(*) AS total_trips,
    count(*) FILTER (edited.is_valid_payment AND trip.is_valid_payment IS NOT TRUE) AS trips_gained,
    count(*) FILTER (trip.is_valid_payment AND edited.is_valid_payment IS NOT TRUE) AS trips_lost,
    sum(valid_revenue) AS revenue_before,
    sum(CASE WHEN edited.is_valid_payment THEN total_amount ELSE 0 END) AS revenue_after
FROM valid_trips AS trip LEFT JOIN edited_codes AS edited USING (payment_type)
GROUP BY ALL
