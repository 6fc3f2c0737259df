SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000 AS gap_minutes
FROM (
    SELECT vendor_id, lag(pickup) OVER (PARTITION BY vendor_id ORDER BY pickup) AS gap_start, pickup AS gap_end
    FROM trips
    WHERE vendor_id IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 2 HOUR
