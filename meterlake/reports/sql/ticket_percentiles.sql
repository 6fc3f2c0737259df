SELECT
    vendor_id,
    year_month,
    total_trips,
    tickets[ceil(50 * len(tickets) / 100)::BIGINT] AS ticket_p50,
    tickets[ceil(90 * len(tickets) / 100)::BIGINT] AS ticket_p90,
    tickets[ceil(99 * len(tickets) / 100)::BIGINT] AS ticket_p99,
    distances[ceil(50 * len(distances) / 100)::BIGINT] AS distance_p50,
    distances[ceil(99 * len(distances) / 100)::BIGINT] AS distance_p99
FROM (
    SELECT
        vendor_id,
        year_month,
        count(*) AS total_trips,
        list(total_amount ORDER BY total_amount) FILTER (total_amount IS NOT NULL) AS tickets,
        list(trip_distance ORDER BY trip_distance) FILTER (trip_distance IS NOT NULL) AS distances
    FROM valid_trips
    GROUP BY ALL
)
