WITH RECURSIVE legs AS MATERIALIZED (
    SELECT
        pu_location_id,
        do_location_id,
        list(trip_seconds ORDER BY trip_seconds)[(count(*) + 1) // 2] AS direct_seconds
    FROM valid_trips
    WHERE pu_location_id != do_location_id AND trip_seconds BETWEEN 60 AND 21600
    GROUP BY ALL
),
best(pu_location_id, do_location_id, best_seconds) USING KEY (pu_location_id, do_location_id) AS (
    SELECT * FROM legs
    UNION ALL
    SELECT longer.*
    FROM (
        SELECT best.pu_location_id, legs.do_location_id, min(best_seconds + direct_seconds) AS seconds
        FROM best JOIN legs ON legs.pu_location_id = best.do_location_id
        WHERE best.pu_location_id != legs.do_location_id
        GROUP BY ALL
    ) AS longer
    LEFT JOIN recurring.best AS known USING (pu_location_id, do_location_id)
    WHERE known.best_seconds IS NULL OR longer.seconds < known.best_seconds
)
SELECT * FROM best LEFT JOIN legs USING (pu_location_id, do_location_id)
