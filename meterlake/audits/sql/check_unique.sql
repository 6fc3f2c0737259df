SELECT *, count(*) AS occurrences
FROM (SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id FROM records)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
