WITH reference AS (
    SELECT feature, avg(number) AS reference_mean, stddev_samp(number) AS std FROM customer_cells GROUP BY feature
),
shifts AS (
    SELECT batch_id, feature, reference_mean, avg(number) AS current_mean,
           abs(current_mean - reference_mean) / nullif(std, 0) AS score
    FROM request_cells LEFT JOIN reference USING (feature) WHERE is_number GROUP BY batch_id, feature, reference_mean, std
)
SELECT *, CASE WHEN round(score, 9) >= 3 THEN 'critical' WHEN round(score, 9) > 2 THEN 'warning' ELSE 'none' END AS severity,
       max(if(round(score, 9) > 2, score, 0)) OVER (PARTITION BY batch_id) AS batch_score
FROM shifts
