WITH contracts AS (SELECT customer_id, min(contract) AS known FROM subscribers GROUP BY customer_id),
classes AS (
    SELECT model_id, coalesce(known, 'unknown') AS contract, class, count(*) FILTER (actual = class) AS support,
           count(*) FILTER (predicted = class) AS chosen, count(*) FILTER (actual = predicted) AS correct
    FROM class_mentions LEFT JOIN contracts USING (customer_id) GROUP BY ALL
)
SELECT model_id, contract, sum(support)::BIGINT AS row_count, sum(correct) / row_count AS accuracy,
       sum(support * 2 * correct / (support + chosen)) / row_count AS f1_score,
       sum(if(class = 1, chosen, 0)) / row_count AS predicted_rate, sum(if(class = 1, support, 0)) / row_count AS actual_rate
FROM classes GROUP BY model_id, contract
