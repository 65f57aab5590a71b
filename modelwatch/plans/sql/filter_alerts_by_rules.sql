SELECT alert_id,
       CASE WHEN severity NOT IN ('MEDIUM', 'HIGH', 'CRITICAL') THEN 'low_severity'
            WHEN hour(raised_at) NOT BETWEEN 9 AND 17 THEN 'outside_hours'
            WHEN alert_type = 'INFRASTRUCTURE' THEN 'disabled_type' ELSE 'passed' END AS outcome
FROM alerts
