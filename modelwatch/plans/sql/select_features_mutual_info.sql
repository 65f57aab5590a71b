WITH used AS (
    SELECT *, quantile_cont(number, [0.25, 0.5, 0.75]) OVER (PARTITION BY feature) AS quartiles
    FROM customer_cells WHERE has_all_numbers AND churn IN ('Yes', 'No')
),
joint AS (
    SELECT feature, if(is_continuous, len([q FOR q IN quartiles IF q < number])::VARCHAR, coalesce(text, 'nan')) AS x,
           churn, count(*) AS n
    FROM used GROUP BY ALL
),
margins AS (
    SELECT *, sum(n) OVER (PARTITION BY feature) AS total, sum(n) OVER (PARTITION BY feature, x) AS of_x,
           sum(n) OVER (PARTITION BY feature, churn) AS of_y
    FROM joint
),
scores AS (SELECT feature, sum(n / total * ln(n * total / (of_x * of_y))) AS score FROM margins GROUP BY feature)
SELECT feature, score, (row_number() OVER (ORDER BY round(score, 9) DESC NULLS LAST, feature))::INT AS feature_rank,
       feature_rank <= 15 AS selected
FROM features LEFT JOIN scores USING (feature)
