SELECT alert_id, alert_type, severity, alert_source, title, message, metadata_json,
       strftime(raised_at, '%Y-%m-%dT%H:%M:%S.%f') AS raised_at, count(resolution_id) > 0 AS resolved,
       strftime(max(resolved_at), '%Y-%m-%dT%H:%M:%S.%f') AS resolved_at
FROM alerts LEFT JOIN alert_resolutions USING (alert_id) GROUP BY ALL
