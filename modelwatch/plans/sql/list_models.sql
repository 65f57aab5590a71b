SELECT model_id, model_name, model_type, stage, trained_at, created_by, description
FROM model_versions ORDER BY trained_at DESC, model_id DESC
