WITH entries AS (
    SELECT run_id, feature, max(importance) AS weight,
           row_number() OVER (PARTITION BY run_id ORDER BY max(importance) DESC, feature) <= 10 AS leads
    FROM (SELECT run_id, unnest(importances, recursive := true) FROM tracking_runs)
    WHERE feature IS NOT NULL AND isfinite(importance) GROUP BY run_id, feature
),
successions AS (
    SELECT run_id, experiment_name, lag(run_id) OVER (PARTITION BY experiment_name ORDER BY started_at, run_id) AS previous_run_id
    FROM tracking_runs SEMI JOIN entries USING (run_id) QUALIFY previous_run_id IS NOT NULL
)
SELECT s.*, count(b.feature)::INT AS shared_features, nullif(corr(a.weight, b.weight), 'NaN'::DOUBLE) AS correlation,
       coalesce(round(correlation, 9) >= 0.8, false) AS stable, (count(*) FILTER (a.leads AND b.leads))::INT AS top_ten_overlap
FROM successions s JOIN entries a USING (run_id)
LEFT JOIN entries b ON b.run_id = previous_run_id AND b.feature = a.feature
GROUP BY s.run_id, experiment_name, previous_run_id
