WITH RECURSIVE points AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id
    FROM (
        SELECT vendor_id, pu_location_id, do_location_id, total_amount, pickup, dropoff, count(*) AS copies
        FROM trips
        GROUP BY ALL
    )
    WHERE COLUMNS(*) IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM points AS a JOIN points AS b USING (vendor_id, pu_location_id, do_location_id, total_amount)
    WHERE abs(epoch_us(a.pickup) - epoch_us(b.pickup)) <= 60000000
        AND abs(epoch_us(a.dropoff) - epoch_us(b.dropoff)) <= 60000000
),
reached(id, origin) AS (
    SELECT id, id FROM points
    UNION
    SELECT other, origin FROM reached JOIN links USING (id)
)
SELECT
    vendor_id, pu_location_id, do_location_id, total_amount, sum(copies)::BIGINT AS trips,
    min(pickup) AS first_pickup, max(pickup) AS last_pickup, max(dropoff) AS last_dropoff
FROM points JOIN (SELECT id, min(origin) AS cluster FROM reached GROUP BY id) USING (id)
GROUP BY cluster, vendor_id, pu_location_id, do_location_id, total_amount
HAVING sum(copies) > 1
