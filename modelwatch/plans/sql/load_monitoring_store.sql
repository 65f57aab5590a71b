SELECT 'alerts' AS store_table, raised_at::DATE AS stored_on, count(*) AS row_count,
       min(alert_id) AS first_id, max(alert_id) AS last_id
FROM alerts GROUP BY ALL
UNION ALL
SELECT 'performance_metrics', logged_at::DATE, count(*), min(snapshot_id), max(snapshot_id) FROM metric_snapshots GROUP BY ALL
