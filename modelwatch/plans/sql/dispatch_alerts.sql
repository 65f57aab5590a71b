SELECT alert_id, alert_type || '_' || (epoch_us(raised_at) // 1000000) AS alert_code,
       CASE WHEN severity NOT IN ('MEDIUM', 'HIGH', 'CRITICAL') THEN 'filtered'
            WHEN sent_id IS NULL THEN 'rate_limited' ELSE 'sent' END AS outcome,
       CASE WHEN outcome = 'rate_limited' THEN last_value(sent_id IGNORE NULLS)
           OVER (PARTITION BY alert_type, alert_source ORDER BY raised_at, alert_id) END AS blocked_by
FROM alerts LEFT JOIN (SELECT alert_id, alert_id AS sent_id FROM sent_alerts) USING (alert_id)
