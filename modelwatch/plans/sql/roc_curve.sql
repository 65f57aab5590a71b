SELECT DISTINCT model_id, probability AS threshold,
       (sum(actual) OVER at_least)::BIGINT AS true_positives, (sum(1 - actual) OVER at_least)::BIGINT AS false_positives,
       true_positives / nullif(sum(actual) OVER whole, 0) AS tpr,
       false_positives / nullif(sum(1 - actual) OVER whole, 0) AS fpr
FROM predictions WHERE actual IN (0, 1) AND probability BETWEEN 0 AND 1
WINDOW whole AS (PARTITION BY model_id), at_least AS (PARTITION BY model_id ORDER BY probability DESC)
