SELECT 'all' AS dimension, 'all' AS member, count(*) AS model_count FROM model_versions
UNION ALL SELECT 'stage', stage, count(*) FROM model_versions GROUP BY stage
UNION ALL SELECT 'model_type', model_type, count(*) FROM model_versions GROUP BY model_type
UNION ALL SELECT 'model_name', model_name, count(*) FROM model_versions GROUP BY model_name
