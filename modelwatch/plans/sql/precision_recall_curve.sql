SELECT DISTINCT model_id, probability AS threshold, count(*) OVER at_least AS flagged,
       avg(actual) OVER at_least AS precision_score, sum(actual) OVER at_least / sum(actual) OVER whole AS recall_score
FROM predictions WHERE actual IN (0, 1) AND probability BETWEEN 0 AND 1
WINDOW whole AS (PARTITION BY model_id), at_least AS (PARTITION BY model_id ORDER BY probability DESC)
QUALIFY sum(actual) OVER whole > 0
