SELECT model_id, model_name,
       (row_number() OVER (PARTITION BY model_name ORDER BY trained_at, model_id))::INT AS history_position,
       model_version, model_type, stage, trained_at,
       if(isfinite(metrics.accuracy), metrics.accuracy, NULL) AS accuracy,
       if(isfinite(metrics.precision_score), metrics.precision_score, NULL) AS precision_score,
       if(isfinite(metrics.recall_score), metrics.recall_score, NULL) AS recall_score,
       if(isfinite(metrics.f1_score), metrics.f1_score, NULL) AS f1_score,
       if(isfinite(metrics.roc_auc), metrics.roc_auc, NULL) AS roc_auc
FROM model_versions
