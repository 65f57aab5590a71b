WITH entries AS (
    SELECT trial_id, unnest(params, recursive := true), generate_subscripts(params, 1) AS place FROM tuning_trials
),
settings AS (
    FROM (SELECT trial_id, param, setting FROM entries QUALIFY place = max(place) OVER (PARTITION BY trial_id, param))
    PIVOT (max(setting) FOR param IN (
        'learning_rate', 'max_depth', 'n_estimators', 'subsample', 'num_leaves', 'min_samples_leaf', 'max_features',
        'bootstrap', 'C' AS inverse_strength, 'penalty', 'max_iter', 'l1_ratio', 'kernel', 'gamma', 'degree'
    ))
)
SELECT trial_id, study_name, score, settings.* EXCLUDE (trial_id)
FROM (FROM tuning_trials QUALIFY count(*) OVER (PARTITION BY study_name) > 1) LEFT JOIN settings USING (trial_id)
WHERE trial_state = 'COMPLETE' AND isfinite(score)
