SELECT alert_id, alert_type, severity, raised_at, resolution_id IS NOT NULL AS resolved, resolved_at, resolved_by
FROM alerts LEFT JOIN alert_resolutions USING (alert_id)
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY resolved_at DESC, resolution_id DESC) = 1
