SELECT unnest(['csv', 'json', 'parquet']) AS file_format, model_id, count(*) AS total_predictions,
       sum(predicted)::BIGINT AS predicted_churners, avg(predicted) AS churn_rate,
       avg(if(probability BETWEEN 0 AND 1, probability, predicted)) AS mean_probability,
       count(*) - count(customer_id) AS without_customer, max(scored_at) AS last_scored_at
FROM predictions WHERE predicted IN (0, 1) AND class_scores IS NULL GROUP BY model_id
