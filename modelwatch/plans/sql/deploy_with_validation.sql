WITH model AS (
    FROM model_versions WHERE model_name = 'retention_core' AND stage = 'staging' ORDER BY trained_at DESC, model_id DESC LIMIT 1
),
weights AS (FROM (SELECT unnest(weights, recursive := true) FROM model) WHERE isfinite(weight)),
examples AS MATERIALIZED (
    SELECT row_number() OVER () AS n, (churn = 'Yes')::INT AS label, COLUMNS(* EXCLUDE (customer_id, churn))::VARCHAR
    FROM (SELECT DISTINCT * FROM subscribers WHERE churn IN ('Yes', 'No'))
),
terms AS (
    SELECT n, label, if(is_number, feature, feature || '=' || text) AS term, if(is_number, try_cast(text AS DOUBLE), 1) AS x
    FROM examples UNPIVOT (text FOR feature IN (COLUMNS(* EXCLUDE (n, label)))) JOIN features USING (feature)
    UNION ALL SELECT n, label, 'intercept', 1 FROM examples
),
scores AS (
    SELECT n, label, coalesce(sum(weight * x ORDER BY term), 0) AS score
    FROM terms LEFT JOIN weights USING (term) WHERE isfinite(x) GROUP BY n, label
),
ranked AS (
    SELECT label, (score > 0)::INT AS predicted,
           rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS midrank
    FROM scores
),
counts AS (
    SELECT count(*) AS n, sum(label) AS p, sum(label * predicted) AS tp, sum((1 - label) * (1 - predicted)) AS tn,
           sum(predicted) AS flagged, avg(midrank) FILTER (label = 1) AS mean_rank
    FROM ranked
)
SELECT (SELECT model_id FROM model) AS model_id, n AS row_count, (tp + tn) / n AS accuracy,
       (p * 2 * tp / greatest(p + flagged, 1) + (n - p) * 2 * tn / greatest(2 * n - p - flagged, 1)) / n AS f1_score,
       (mean_rank - (p + 1) / 2) / nullif(n - p, 0) AS roc_auc, if(accuracy >= 0.75, 'production', 'staging') AS stage
FROM counts WHERE EXISTS (FROM model)
