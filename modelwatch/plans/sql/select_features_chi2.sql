WITH coded AS (
    SELECT feature, churn,
           if(is_number, number, dense_rank() OVER (PARTITION BY feature ORDER BY coalesce(text, 'nan')) - 1) AS x
    FROM customer_cells WHERE has_all_numbers AND lowest >= 0 AND churn IN ('Yes', 'No')
),
classes AS (
    SELECT feature, sum(x) AS observed, sum(sum(x)) OVER w * count(*) / sum(count(*)) OVER w AS expected
    FROM coded GROUP BY feature, churn WINDOW w AS (PARTITION BY feature)
),
scores AS (
    SELECT feature, sum((observed - expected) ** 2 / expected) AS score
    FROM classes GROUP BY feature HAVING count(*) = 2 AND min(expected) > 0
)
SELECT feature, score, (row_number() OVER (ORDER BY round(score, 9) DESC NULLS LAST, feature))::INT AS feature_rank,
       feature_rank <= 15 AS selected
FROM features LEFT JOIN scores USING (feature)
