WITH names(vendor_id, name) AS (
    VALUES
        (1, 'Creative Mobile Technologies, LLC'),
        (2, 'Curb Mobility, LLC'),
        (6, 'Myle Technologies Inc'),
        (7, 'Helix')
)
SELECT DISTINCT vendor_id, coalesce(name, 'Unknown vendor') AS vendor_name
FROM trips LEFT JOIN names USING (vendor_id)
WHERE vendor_id IS NOT NULL
