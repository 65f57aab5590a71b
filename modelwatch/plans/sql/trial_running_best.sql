SELECT trial_id, study_name, trial_number, score, started_at, max(score) OVER so_far AS best_so_far,
       coalesce(score > max(score) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improved
FROM tuning_trials WHERE trial_state = 'COMPLETE' AND isfinite(score)
WINDOW so_far AS (PARTITION BY study_name ORDER BY trial_number, trial_id)
