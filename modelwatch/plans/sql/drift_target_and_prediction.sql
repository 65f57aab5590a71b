WITH sides AS (
    SELECT model_id AS subject, feature, count(class) FILTER (scored_at < '2025-03-01') AS reference_count,
           count(class) FILTER (scored_at >= '2025-03-01') AS current_count
    FROM predictions UNPIVOT INCLUDE NULLS (class FOR feature IN (actual, predicted)) GROUP BY ALL
)
SELECT subject AS model_id, feature AS column_name, reference_count, current_count, statistic, p_value,
       coalesce(p_value < 0.05, false) AS drifted
FROM sides LEFT JOIN (FROM two_sample_tests WHERE comparison = 'outcomes' AND method = 'chi2') USING (subject, feature)
