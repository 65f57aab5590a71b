WITH stored AS (
    SELECT * REPLACE (if(isnan(monthly_charges), NULL, monthly_charges) AS monthly_charges)
    FROM (
        SELECT true AS old, * EXCLUDE (churn) FROM subscribers
        UNION ALL SELECT false, * EXCLUDE (request_id, batch_id, requested_at, model_id) FROM scoring_requests
    )
),
counts AS (
    SELECT column_name, text, count(*) FILTER (old) AS r, count(*) FILTER (NOT old) AS c
    FROM (SELECT old, COLUMNS(* EXCLUDE (old))::VARCHAR FROM stored)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (old))))
    GROUP BY ALL
    UNION ALL SELECT feature, NULL, 0, 0 FROM features
    UNION ALL SELECT 'customer_id', NULL, 0, 0
)
SELECT column_name,
       sum(r)::BIGINT AS reference_rows,
       (SELECT count(*) - count(DISTINCT s) FROM stored s WHERE old) AS reference_duplicates,
       (sum(r) FILTER (text IS NULL))::BIGINT AS reference_missing, count(text) FILTER (r > 0) AS reference_distinct,
       sum(c)::BIGINT AS current_rows,
       (SELECT count(*) - count(DISTINCT s) FROM stored s WHERE NOT old) AS current_duplicates,
       (sum(c) FILTER (text IS NULL))::BIGINT AS current_missing, count(text) FILTER (c > 0) AS current_distinct,
       count(text) FILTER (r = 0) AS new_values
FROM counts GROUP BY column_name
