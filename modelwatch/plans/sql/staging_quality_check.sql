SELECT folder, coalesce(r.accuracy, 0) AS accuracy, coalesce(r.f1_score, 0) AS f1_score,
       CASE WHEN coalesce(r.accuracy, 0) = 0 THEN 'skipped' WHEN r.accuracy < 0.75 THEN 'failed' ELSE 'passed' END AS verdict,
       CASE WHEN row_number() OVER (ORDER BY coalesce(registered_text, '') DESC, folder) = 1
            THEN coalesce(r.accuracy >= 0.75 AND r.f1_score >= 0.8, false) END AS retrain_accepted
FROM model_records r WHERE stage = 'staging'
