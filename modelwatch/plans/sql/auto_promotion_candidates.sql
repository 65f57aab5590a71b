WITH challengers AS (
    SELECT model_name, model_id AS challenger_id, metrics.f1_score AS challenger_f1
    FROM model_versions WHERE stage = 'staging' AND isfinite(metrics.f1_score)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY metrics.f1_score DESC, trained_at DESC, model_id DESC) = 1
),
champions AS (
    SELECT model_name, model_id AS champion_id, if(isfinite(metrics.f1_score), metrics.f1_score, NULL) AS champion_f1
    FROM model_versions WHERE stage = 'production'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, model_id DESC) = 1
)
SELECT *, CASE WHEN champion_f1 > 0 THEN (challenger_f1 - champion_f1) / champion_f1 END AS gain,
       CASE WHEN gain IS NULL THEN 'no_baseline' WHEN round(gain, 9) >= 0.02 THEN 'promote' ELSE 'keep' END AS decision
FROM challengers LEFT JOIN champions USING (model_name)
