SELECT
    file_month AS source_year_month,
    CASE WHEN min(edition) = 2 THEN 'added' WHEN max(edition) = 2 THEN 'replaced' ELSE 'untouched' END AS action,
    coalesce(max(row_count) FILTER (edition = 1), 0) AS rows_before,
    last(row_count ORDER BY edition) AS rows_after,
    last(billed ORDER BY edition) AS billed_total
FROM (SELECT file_month, edition, count(*) AS row_count, sum(total_amount) AS billed FROM delivered GROUP BY ALL)
GROUP BY file_month
