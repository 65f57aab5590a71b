WITH members AS (
    SELECT 'all' AS dimension, 'all' AS member
    UNION ALL SELECT 'severity', unnest(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'])
    UNION ALL SELECT 'type', unnest(['DATA_DRIFT', 'MODEL_DEGRADATION', 'THRESHOLD_BREACH', 'SYSTEM_ERROR', 'INFRASTRUCTURE'])
),
states AS (
    SELECT unnest(['all', 'severity', 'type']) AS dimension, unnest(['all', severity, alert_type]) AS member,
           alert_id IN (SELECT alert_id FROM alert_resolutions) AS done,
           (SELECT max(raised_at) FROM alert_log) - raised_at AS age
    FROM alerts
)
SELECT dimension, member, count(done) AS total, count(*) FILTER (NOT done) AS active, count(*) FILTER (done) AS resolved,
       count(*) FILTER (age <= INTERVAL 24 HOURS) AS last_24h, count(*) FILTER (age <= INTERVAL 7 DAYS) AS last_7d
FROM members LEFT JOIN states USING (dimension, member) GROUP BY ALL
