WITH deciles AS (
    SELECT feature, quantile_cont(number, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts
    FROM customer_cells GROUP BY feature
),
bins AS (
    SELECT month_start, feature, if(is_continuous, len([cut FOR cut IN cuts IF cut < number])::VARCHAR, text) AS bin,
           count(*) FILTER (is_reference) AS r, count(*) FILTER (NOT is_reference) AS c
    FROM monthly_samples LEFT JOIN deciles USING (feature) WHERE text IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT *, greatest(r / sum(r) OVER w, 0.0001) AS old, greatest(c / sum(c) OVER w, 0.0001) AS new
    FROM bins WINDOW w AS (PARTITION BY month_start, feature)
),
indices AS (
    SELECT month_start, feature, sum((new - old) * ln(new / old)) AS psi
    FROM shares GROUP BY ALL HAVING sum(r) > 0 AND sum(c) > 0
)
SELECT month_start, feature, psi,
       CASE WHEN psi > if(is_continuous, 0.3, 0.25) THEN 'significant'
            WHEN psi > if(is_continuous, 0.2, 0.15) THEN 'drift' ELSE 'stable' END AS grade
FROM (SELECT DISTINCT month_start, feature, is_continuous FROM monthly_samples) LEFT JOIN indices USING (month_start, feature)
