WITH shares AS (
    SELECT batch_id, feature, count(*) AS row_count,
           100 * count(*) FILTER (text IS NULL) / count(*) AS missing,
           100 * count(*) FILTER (is_continuous AND number NOT BETWEEN 0 AND
               CASE feature WHEN 'tenure' THEN 100 WHEN 'monthly_charges' THEN 200 ELSE 10000 END) / count(*) AS outside
    FROM request_cells GROUP BY ALL
)
SELECT batch_id, row_count,
       coalesce(list(feature ORDER BY feature) FILTER (outside > 5), []) AS range_errors,
       coalesce(list(feature ORDER BY feature) FILTER (outside > 0 AND outside <= 5), []) AS range_warnings,
       coalesce(list(feature ORDER BY feature) FILTER (missing > 30), []) AS sparse_columns,
       CASE WHEN max(outside) > 5 THEN 'error' WHEN max(outside) > 0 OR max(missing) > 30 THEN 'warning' ELSE 'ok' END AS verdict
FROM shares GROUP BY batch_id, row_count
