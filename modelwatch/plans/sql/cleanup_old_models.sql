SELECT model_id, model_name, stage,
       (row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, model_id DESC))::INT AS age_rank,
       age_rank > 5 AS deleted
FROM model_versions WHERE stage != 'production'
UNION ALL
SELECT model_id, model_name, stage, NULL, false FROM model_versions WHERE stage = 'production'
