WITH staged AS (
    SELECT folder, coalesce(model_type, 'unknown') AS model_type, coalesce(f1_score, 0) AS f1_score,
           coalesce(accuracy, 0) AS accuracy,
           row_number() OVER (ORDER BY coalesce(f1_score, 0) DESC, registered_text DESC NULLS LAST, folder) AS place
    FROM model_records WHERE stage = 'staging'
)
SELECT * EXCLUDE (place), (row_number() OVER (PARTITION BY model_type ORDER BY place))::INT AS rank_in_type, place = 1 AS promoted
FROM staged
