WITH classes AS (
    SELECT model_id, scored_at::DATE AS scored_on, class, count(*) FILTER (actual = class) AS support,
           count(*) FILTER (predicted = class) AS chosen, count(*) FILTER (actual = predicted) AS correct
    FROM class_mentions GROUP BY ALL
),
ranked AS (
    SELECT model_id, scored_at::DATE AS scored_on, actual,
           rank() OVER (PARTITION BY model_id, scored_on ORDER BY probability)
               + (count(*) OVER (PARTITION BY model_id, scored_on, probability) - 1) / 2 AS midrank
    FROM predictions WHERE predicted IS NOT NULL AND actual IN (0, 1) AND probability BETWEEN 0 AND 1
),
areas AS (
    SELECT model_id, scored_on, (sum(midrank * actual) / sum(actual) - (sum(actual) + 1) / 2) / sum(1 - actual) AS roc_auc
    FROM ranked GROUP BY ALL HAVING count(DISTINCT actual) = 2
),
metrics AS (
    SELECT model_id, scored_on, sum(support)::BIGINT AS data_size, sum(correct) / data_size AS accuracy,
           sum(support * correct / greatest(chosen, 1)) / data_size AS precision_score,
           sum(support * correct / greatest(support, 1)) / data_size AS recall_score,
           sum(support * 2 * correct / (support + chosen)) / data_size AS f1_score
    FROM classes GROUP BY model_id, scored_on
)
SELECT model_id, scored_on, metric, data_size, reading,
       round(reading, 9) < CASE WHEN metric IN ('accuracy', 'roc_auc') THEN 0.8 WHEN metric = 'recall_score' THEN 0.7 ELSE 0.75 END AS breached,
       avg(reading) OVER (PARTITION BY model_id, metric ORDER BY scored_on ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline,
       coalesce(baseline > 0 AND round((baseline - reading) / baseline, 9) > 0.05, false) AS degraded
FROM (FROM metrics LEFT JOIN areas USING (model_id, scored_on))
UNPIVOT (reading FOR metric IN (accuracy, precision_score, recall_score, f1_score, roc_auc))
