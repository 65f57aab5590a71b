SELECT study_name, count(*) AS trial_count, count(result) AS complete_count, max(result) AS best_score,
       first(trial_number ORDER BY result DESC, trial_number) FILTER (result IS NOT NULL) AS best_trial_number,
       avg(result) AS mean_score, stddev_pop(result) AS std_score,
       (row_number() OVER (ORDER BY max(result) DESC NULLS LAST, study_name))::INT AS study_rank
FROM (SELECT *, CASE WHEN trial_state = 'COMPLETE' AND isfinite(score) THEN score END AS result FROM tuning_trials)
WHERE starts_with(study_name, 'churn_') GROUP BY study_name
