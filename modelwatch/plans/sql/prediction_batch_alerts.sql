SELECT model_id, batch_id, count(*) AS total_predictions, sum(predicted)::BIGINT AS predicted_churners,
       predicted_churners / total_predictions AS churn_rate,
       CASE WHEN round(abs(churn_rate - 0.25), 9) >= 0.2 THEN 'critical'
            WHEN round(abs(churn_rate - 0.25), 9) > 0.1 THEN 'warning' ELSE 'none' END AS rate_alert,
       avg((probability < 0.6)::INT) FILTER (probability BETWEEN 0 AND 1) AS low_confidence_share,
       coalesce(round(low_confidence_share, 9) > 0.5, false) AS low_confidence
FROM predictions WHERE predicted IN (0, 1) AND class_scores IS NULL GROUP BY model_id, batch_id
