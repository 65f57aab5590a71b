WITH RECURSIVE classes AS (
    SELECT model_id, batch_id, class, max(scored_at) AS scored_at, count(*) FILTER (actual = class) AS support,
           count(*) FILTER (predicted = class) AS chosen, count(*) FILTER (actual = predicted) AS correct
    FROM class_mentions GROUP BY ALL
),
ranked AS (
    SELECT model_id, batch_id, actual,
           rank() OVER (PARTITION BY model_id, batch_id ORDER BY probability)
               + (count(*) OVER (PARTITION BY model_id, batch_id, probability) - 1) / 2 AS midrank
    FROM predictions WHERE predicted IS NOT NULL AND actual IN (0, 1) AND probability BETWEEN 0 AND 1
),
areas AS (
    SELECT model_id, batch_id, (sum(midrank * actual) / sum(actual) - (sum(actual) + 1) / 2) / sum(1 - actual) AS roc_auc
    FROM ranked GROUP BY ALL HAVING count(DISTINCT actual) = 2
),
metrics AS (
    SELECT model_id, batch_id, max(scored_at) AS raised_at, sum(support) AS n, sum(correct) / n AS accuracy,
           sum(support * correct / greatest(chosen, 1)) / n AS precision_score,
           sum(support * correct / greatest(support, 1)) / n AS recall_score,
           sum(support * 2 * correct / (support + chosen)) / n AS f1_score
    FROM classes GROUP BY model_id, batch_id
),
judged AS (
    SELECT *, avg(reading) OVER (
               PARTITION BY model_id, metric ORDER BY raised_at, batch_id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
           ) AS baseline
    FROM (FROM metrics LEFT JOIN areas USING (model_id, batch_id))
    UNPIVOT (reading FOR metric IN (accuracy, precision_score, recall_score, f1_score, roc_auc))
),
found(alert_type, batch_id, model_id, metric, severity, raised_at) AS (
    SELECT 'DATA_DRIFT', batch_id, '*', '*', 'HIGH', checked_at FROM batch_drift WHERE len(drifted_features) > 2
    UNION ALL SELECT 'MODEL_DEGRADATION', batch_id, model_id, metric, 'HIGH', raised_at FROM judged
    WHERE round(reading, 9) < CASE WHEN metric IN ('accuracy', 'roc_auc') THEN 0.8 WHEN metric = 'recall_score' THEN 0.7 ELSE 0.75 END
    UNION ALL SELECT 'MODEL_DEGRADATION', batch_id, model_id, metric, 'MEDIUM', raised_at FROM judged
    WHERE baseline > 0 AND round((baseline - reading) / baseline, 9) > 0.05
),
raised AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY raised_at, batch_id, model_id, metric, severity) AS turn FROM found),
sent(kind, sent_at, turn) AS (
    SELECT alert_type, min(raised_at), min(turn) FROM raised GROUP BY alert_type
    UNION ALL
    SELECT kind, min(raised_at), min(raised.turn) FROM sent JOIN raised ON alert_type = kind
    WHERE raised_at >= sent_at + to_minutes(if(kind = 'DATA_DRIFT', 30, 60)) GROUP BY kind
)
SELECT raised.* EXCLUDE (turn), if(kind IS NULL, 'rate_limited', 'sent') AS outcome FROM raised LEFT JOIN sent USING (turn)
