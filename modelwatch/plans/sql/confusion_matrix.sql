WITH classes AS (SELECT DISTINCT model_id, class FROM class_mentions)
SELECT a.model_id, a.class AS actual, b.class AS predicted, count(prediction_id) AS row_count
FROM classes a JOIN classes b USING (model_id)
LEFT JOIN predictions p ON p.model_id = a.model_id AND p.actual = a.class AND p.predicted = b.class
GROUP BY ALL
