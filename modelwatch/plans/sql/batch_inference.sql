WITH model AS (
    FROM model_versions WHERE model_name = 'retention_core' AND stage = 'production'
    ORDER BY trained_at DESC, model_id DESC LIMIT 1
),
weights AS (FROM (SELECT unnest(weights, recursive := true) FROM model) WHERE isfinite(weight)),
medians AS (SELECT feature, median(number) AS median FROM customer_cells GROUP BY feature),
terms AS (
    SELECT request_id, if(is_number, feature, feature || '=' || text) AS term,
           if(is_number, coalesce(number, median, 0), 1) AS x
    FROM request_cells LEFT JOIN medians USING (feature)
    UNION ALL SELECT request_id, 'intercept', 1 FROM requests
),
scores AS (
    SELECT request_id, 1 / (1 + exp(-coalesce(sum(weight * x), 0))) AS p
    FROM terms LEFT JOIN weights USING (term) GROUP BY request_id
)
SELECT request_id, batch_id, customer_id, (SELECT model_id FROM model) AS model_id,
       1 - p AS probability_class_0, p AS probability_class_1, (p > 0.5)::INT AS prediction
FROM requests JOIN scores USING (request_id) WHERE EXISTS (FROM model)
