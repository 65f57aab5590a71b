WITH deployed AS (FROM model_records WHERE stage IN ('staging', 'production') AND model_id IS NOT NULL)
SELECT stage, model_id, (
    SELECT other.model_id FROM deployed other WHERE other.stage = own.stage AND other.model_id != own.model_id
    ORDER BY coalesce(registered_text, '') DESC, folder LIMIT 1
) AS rollback_to
FROM (SELECT DISTINCT stage, model_id FROM deployed) own
