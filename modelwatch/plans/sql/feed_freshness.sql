SELECT source_table, feed, max(seen_at) AS last_seen,
       date_diff('microsecond', last_seen, TIMESTAMP '2025-05-01') / 3600e6 AS age_hours, age_hours > 24 AS stale
FROM (
    SELECT 'export_files' AS source_table, regexp_replace(file_path, '/?[^/]*$', '') AS feed, delivered_at AS seen_at
    FROM export_files
    UNION ALL
    SELECT 'prediction_log', model_id, scored_at FROM prediction_log
)
WHERE seen_at <= TIMESTAMP '2025-05-01'
GROUP BY source_table, feed
