WITH RECURSIVE commands AS (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY issued_at, command_id) AS step,
           if(command = 'archive', 'archived', target_stage) AS target
    FROM (SELECT DISTINCT * FROM registry_commands)
),
states(model_id, step, stage, promoted_from, applied) AS (
    SELECT model_id, 0::BIGINT, stage, NULL::VARCHAR, 0::BIGINT
    FROM model_versions FULL JOIN (SELECT DISTINCT model_id FROM commands) USING (model_id)
    UNION ALL
    SELECT model_id, step,
           CASE WHEN NOT allowed THEN stage WHEN command != 'delete' THEN target END,
           CASE WHEN NOT allowed THEN promoted_from
                WHEN command IN ('promote', 'archive') THEN if(stage = target, promoted_from, stage) END,
           applied + allowed::INT
    FROM (
        SELECT c.*, s.stage, s.promoted_from, s.applied,
               CASE WHEN command = 'delete' THEN s.stage IS NOT NULL AND (s.stage != 'production' OR forced)
                    WHEN target IS NULL OR target NOT IN ('staging', 'production', 'archived') THEN false
                    WHEN command = 'register' THEN s.stage IS NULL OR forced
                    WHEN command IN ('promote', 'archive') THEN s.stage IS NOT NULL END IS TRUE AS allowed
        FROM states s JOIN commands c ON c.model_id = s.model_id AND c.step = s.step + 1
    )
)
SELECT model_id, stage IS NOT NULL AS is_present, stage, promoted_from, applied, step - applied AS refused
FROM states QUALIFY step = max(step) OVER (PARTITION BY model_id)
