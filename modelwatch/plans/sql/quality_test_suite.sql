WITH numbered AS (
    SELECT row_number() OVER () AS n, * REPLACE (if(isnan(monthly_charges), NULL, monthly_charges) AS monthly_charges)
    FROM scoring_requests
),
cells AS (
    FROM (SELECT n, batch_id, COLUMNS(* EXCLUDE (n, request_id, batch_id, requested_at, model_id, customer_id))::VARCHAR FROM numbered)
    UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (n, batch_id))))
),
tests(batch_id, test_name, observed) AS (
    SELECT batch_id, 'columns_with_missing', count(DISTINCT feature) FILTER (text IS NULL) FROM cells GROUP BY 1
    UNION ALL
    SELECT batch_id, 'rows_with_missing', count(DISTINCT n) FILTER (text IS NULL) FROM cells GROUP BY 1
    UNION ALL
    SELECT batch_id, 'constant_columns', count(*) FILTER (different <= 1)
    FROM (SELECT batch_id, count(DISTINCT text) AS different FROM cells GROUP BY batch_id, feature) GROUP BY 1
    UNION ALL
    SELECT batch_id, 'duplicated_rows', count(*) - count(DISTINCT request_id) FROM scoring_requests GROUP BY 1
    UNION ALL
    SELECT batch_id, 'column_types',
           count(*) FILTER (trim(total_charges, ' ') != '' AND isfinite(try_cast(total_charges AS DOUBLE)) IS NOT TRUE)
    FROM scoring_requests GROUP BY 1
)
SELECT *, observed = 0 AS passed, (count(*) FILTER (observed = 0) OVER (PARTITION BY batch_id))::INT AS tests_passed
FROM tests
