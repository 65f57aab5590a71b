SELECT dimension, member, count(*) AS alert_count, list(alert_id ORDER BY raised_at DESC, alert_id DESC)[:10] AS latest_ids
FROM (
    SELECT *, unnest(['all', 'severity', 'type']) AS dimension, unnest(['all', severity, alert_type]) AS member
    FROM alerts WHERE raised_at >= (SELECT max(raised_at) FROM alert_log) - INTERVAL 24 HOURS
)
GROUP BY ALL
