SELECT alert_id, alert_type, alert_source, severity, raised_at FROM alerts SEMI JOIN sent_alerts USING (alert_id)
