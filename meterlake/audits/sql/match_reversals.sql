SELECT
    vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id,
    abs(total_amount) AS amount,
    count(*) FILTER (total_amount > 0) AS charges,
    count(*) FILTER (total_amount < 0) AS reversals,
    least(charges, reversals) AS matched,
    reversals - least(charges, reversals) AS unmatched_reversals
FROM trips
GROUP BY 1, 2, 3, 4, 5, 6
HAVING reversals > 0
