WITH billed AS (SELECT *, date_trunc('month', pickup) AS month FROM valid_trips WHERE total_amount IS NOT NULL),
old_prices AS (
    SELECT vendor_id, pu_location_id, do_location_id, month + INTERVAL 1 MONTH AS month, avg(total_amount) AS old_price
    FROM billed GROUP BY ALL
),
old_tickets AS (
    SELECT vendor_id, month + INTERVAL 1 MONTH AS month, avg(total_amount) AS old_ticket FROM billed GROUP BY ALL
)
SELECT
    b.vendor_id,
    year_month,
    count(*) AS trips,
    count(old_price) AS matched_trips,
    avg(total_amount) AS avg_ticket,
    any_value(old_ticket) AS previous_ticket,
    avg(coalesce(old_price, total_amount)) AS ticket_at_old_prices,
    avg_ticket / nullif(ticket_at_old_prices, 0) AS price_factor,
    ticket_at_old_prices / nullif(previous_ticket, 0) AS mix_factor
FROM billed b
JOIN old_tickets t ON b.month = t.month AND b.vendor_id IS NOT DISTINCT FROM t.vendor_id
LEFT JOIN old_prices p
    ON b.month = p.month AND b.vendor_id IS NOT DISTINCT FROM p.vendor_id
    AND b.pu_location_id IS NOT DISTINCT FROM p.pu_location_id
    AND b.do_location_id IS NOT DISTINCT FROM p.do_location_id
GROUP BY b.vendor_id, year_month
