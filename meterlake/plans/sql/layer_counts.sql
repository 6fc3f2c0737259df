SELECT 'bronze' AS layer, file_month AS year_month, count(*) AS row_count FROM current_records GROUP BY file_month
UNION ALL
SELECT 'silver', file_month, count(*)
FROM labelled
WHERE in_month AND (edition = 2) = (file_month IS NOT DISTINCT FROM (SELECT min(file_month) FROM later_months))
GROUP BY file_month
UNION ALL
SELECT 'fact', file_month, count(*) FROM trips GROUP BY file_month
