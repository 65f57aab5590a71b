WITH classes AS (
    SELECT model_id, count(*) FILTER (actual = class) AS support, count(*) FILTER (predicted = class) AS chosen,
           count(*) FILTER (actual = predicted) AS correct
    FROM class_mentions GROUP BY model_id, class
),
ranked AS (
    SELECT model_id, actual,
           rank() OVER (PARTITION BY model_id ORDER BY probability)
               + (count(*) OVER (PARTITION BY model_id, probability) - 1) / 2 AS midrank
    FROM predictions WHERE predicted IS NOT NULL AND actual IN (0, 1) AND probability BETWEEN 0 AND 1
),
areas AS (
    SELECT model_id, (sum(midrank * actual) / sum(actual) - (sum(actual) + 1) / 2) / sum(1 - actual) AS roc_auc
    FROM ranked GROUP BY model_id HAVING count(DISTINCT actual) = 2
),
metrics AS (
    SELECT model_id, sum(support)::BIGINT AS row_count, sum(correct) / row_count AS accuracy,
           sum(support * correct / greatest(chosen, 1)) / row_count AS precision_score,
           sum(support * correct / greatest(support, 1)) / row_count AS recall_score,
           sum(support * 2 * correct / (support + chosen)) / row_count AS f1_score
    FROM classes GROUP BY model_id
),
judged AS (
    SELECT *,
           coalesce(round(accuracy, 9) >= 0.8 AND round(roc_auc, 9) >= 0.8
                    AND round(least(precision_score, recall_score, f1_score), 9) >= 0.7, false) AS passed,
           (accuracy + precision_score + recall_score + f1_score + roc_auc) / 5 AS composite
    FROM metrics LEFT JOIN areas USING (model_id)
)
SELECT *, composite IS NOT NULL AND row_number() OVER (ORDER BY round(composite, 9) DESC NULLS LAST, model_id) = 1 AS is_best
FROM judged
