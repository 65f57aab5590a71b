SELECT alert_id, alert_type, severity, alert_source, raised_at, title
FROM alerts ANTI JOIN alert_resolutions USING (alert_id)
WHERE severity IN ('HIGH', 'CRITICAL') AND raised_at >= (SELECT max(raised_at) FROM alert_log) - INTERVAL 168 HOURS
