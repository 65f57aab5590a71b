SELECT model_id, time_bucket(INTERVAL 30 MINUTES, scored_at) AS window_start, count(*) AS predictions,
       avg(predicted) AS churn_rate, avg((predicted = actual)::INT) AS accuracy,
       count(*) FILTER (latency_ms > 1000) AS slow_answers,
       round(abs(churn_rate - 0.25), 9) > 0.1 AS rate_anomaly, coalesce(round(accuracy, 9) < 0.75, false) AS accuracy_drop
FROM predictions WHERE predicted IN (0, 1) AND class_scores IS NULL GROUP BY model_id, window_start
