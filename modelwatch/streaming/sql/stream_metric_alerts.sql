WITH compared AS (
    SELECT *,
           CASE WHEN metric IN ('accuracy', 'roc_auc') THEN 0.8 WHEN metric = 'recall_score' THEN 0.7 ELSE 0.75 END::DOUBLE AS floor,
           avg(reading) OVER (
               PARTITION BY model_id, metric ORDER BY logged_at, snapshot_id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
           ) AS baseline
    FROM readings
)
SELECT snapshot_id, metric, 'THRESHOLD_BREACH' AS alert_type, model_id, 'HIGH' AS severity, reading, floor AS compared_with
FROM compared WHERE round(reading, 9) < floor
UNION ALL
SELECT snapshot_id, metric, 'PERFORMANCE_DEGRADATION', model_id, 'MEDIUM', reading, baseline
FROM compared WHERE baseline > 0 AND round((baseline - reading) / baseline, 9) > 0.05
