WITH chosen AS (
    SELECT feature, if(count(DISTINCT number) > 10, 'ks', 'chi2') AS method
    FROM features LEFT JOIN customer_cells USING (feature) GROUP BY feature
)
SELECT feature, method, statistic, p_value, coalesce(p_value < 0.05, false) AS drifted,
       count(*) FILTER (p_value < 0.05) OVER () / 19 AS drift_share,
       CASE WHEN drift_share > 0.25 THEN 'HIGH' WHEN drift_share > 0.15 THEN 'MEDIUM' ELSE 'NONE' END AS severity
FROM chosen LEFT JOIN (FROM two_sample_tests WHERE comparison = 'requests') USING (feature, method)
