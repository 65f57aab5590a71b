SELECT model_name, stage, count(*) OVER (PARTITION BY model_name, stage) AS versions, model_id, model_version, model_type, trained_at
FROM model_versions
QUALIFY row_number() OVER (PARTITION BY model_name, stage ORDER BY trained_at DESC, model_id DESC) = 1
