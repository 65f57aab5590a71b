SELECT experiment_name, count(*) OVER (PARTITION BY experiment_name) AS eligible_runs, run_id,
       coalesce(model_type, 'unknown') AS model_type, artifact_uri, started_at,
       if(isfinite(metrics.accuracy), metrics.accuracy, NULL) AS accuracy,
       if(isfinite(metrics.precision_score), metrics.precision_score, NULL) AS precision_score,
       if(isfinite(metrics.recall_score), metrics.recall_score, NULL) AS recall_score,
       metrics.f1_score AS f1_score,
       if(isfinite(metrics.roc_auc), metrics.roc_auc, NULL) AS roc_auc
FROM tracking_runs WHERE isfinite(metrics.f1_score) AND artifact_uri IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_name ORDER BY metrics.f1_score DESC, started_at DESC, run_id) = 1
