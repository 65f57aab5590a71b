WITH classes AS (
    SELECT model_id, class, count(*) FILTER (actual = class) AS n, count(*) FILTER (actual = predicted) AS correct,
           correct / greatest(count(*) FILTER (predicted = class), 1) AS p, correct / greatest(n, 1) AS r,
           if(correct = 0, 0, 2 * p * r / (p + r)) AS f
    FROM class_mentions GROUP BY model_id, class
)
SELECT model_id, class::VARCHAR AS entry, p AS precision_score, r AS recall_score, f AS f1_score, n AS support FROM classes
UNION ALL
SELECT model_id, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
FROM classes GROUP BY model_id
UNION ALL
SELECT model_id, 'accuracy', sum(correct) / sum(n) AS share, share, share, sum(n)::BIGINT FROM classes GROUP BY model_id
