SELECT experiment_name, count(*) OVER (PARTITION BY experiment_name) AS total_runs, run_id AS best_run_id,
       if(isfinite(metrics.f1_score), metrics.f1_score, 0) AS best_f1_score,
       if(isfinite(metrics.accuracy), metrics.accuracy, 0) AS best_accuracy
FROM tracking_runs
QUALIFY row_number() OVER (PARTITION BY experiment_name ORDER BY best_f1_score DESC, started_at DESC, run_id) = 1
