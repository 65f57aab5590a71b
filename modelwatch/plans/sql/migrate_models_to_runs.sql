SELECT 'tracked' AS origin, run_id AS run_name, model_type,
       if(isfinite(metrics.accuracy), metrics.accuracy, NULL) AS accuracy,
       if(isfinite(metrics.f1_score), metrics.f1_score, NULL) AS f1_score
FROM tracking_runs
UNION ALL
SELECT 'local_staging', 'migrated_' || folder, coalesce(model_type, 'unknown'), accuracy, f1_score
FROM model_records WHERE stage = 'staging'
UNION ALL (
    SELECT 'local_production', 'production_' || folder, coalesce(model_type, 'unknown'), accuracy, f1_score
    FROM model_records WHERE stage = 'production' ORDER BY modified_at DESC, file_path DESC LIMIT 1
)
