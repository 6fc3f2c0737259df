SELECT column_name, bad_value, vendor_id, tpep_pickup_datetime, pu_location_id
FROM (
    UNPIVOT (SELECT * REPLACE (passenger_count::DOUBLE AS passenger_count) FROM valid_trips)
    ON total_amount, fare_amount, tip_amount, tolls_amount, passenger_count
    INTO NAME column_name VALUE bad_value
)
WHERE bad_value < 0
