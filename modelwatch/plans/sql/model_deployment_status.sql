SELECT id AS model_id,
       EXISTS (FROM model_records WHERE model_id = id AND stage = 'staging') AS in_staging,
       EXISTS (FROM model_records WHERE model_id = id AND stage = 'production') AS in_production,
       (SELECT min_by(stage, list_position(['staging', 'production', 'archived'], stage))
        FROM model_records WHERE folder = id) AS found_in
FROM (SELECT folder AS id FROM model_records UNION SELECT model_id FROM model_records WHERE model_id IS NOT NULL)
