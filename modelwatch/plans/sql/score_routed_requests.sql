WITH routed AS (
    SELECT request_id, coalesce(model_id, (
        SELECT model_id FROM model_versions WHERE stage = 'production' AND weights IS NOT NULL
        ORDER BY trained_at DESC, model_id DESC LIMIT 1
    )) AS model_id
    FROM requests
),
weights AS (FROM (SELECT model_id, unnest(weights, recursive := true) FROM model_versions) WHERE isfinite(weight)),
terms AS (
    SELECT request_id, if(is_number, feature, feature || '=' || text) AS term, if(is_number, coalesce(number, 0), 1) AS x
    FROM request_cells
    UNION ALL SELECT request_id, 'intercept', 1 FROM requests
),
scores AS (
    SELECT request_id, sum(weight * x) AS score
    FROM terms JOIN routed USING (request_id) JOIN weights USING (model_id, term) GROUP BY request_id
)
SELECT request_id, model_id,
       CASE WHEN v.stage IS NULL THEN 'not_found' WHEN v.weights IS NULL THEN 'no_artifact' ELSE 'scored' END AS outcome,
       CASE WHEN outcome = 'scored' THEN 1 / (1 + exp(-coalesce(score, 0))) END AS probability,
       (probability > 0.5)::INT AS prediction
FROM routed LEFT JOIN model_versions v USING (model_id) LEFT JOIN scores USING (request_id)
