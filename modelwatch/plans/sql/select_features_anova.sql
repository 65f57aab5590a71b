WITH coded AS (
    SELECT feature, churn,
           if(is_number, number, dense_rank() OVER (PARTITION BY feature ORDER BY coalesce(text, 'nan')) - 1) AS x
    FROM customer_cells WHERE has_all_numbers AND churn IN ('Yes', 'No')
),
centred AS (
    SELECT *, avg(x) OVER (PARTITION BY feature) AS overall, avg(x) OVER (PARTITION BY feature, churn) AS own FROM coded
),
scores AS (
    SELECT feature, sum((own - overall) ** 2) * (count(*) - 2) / nullif(sum((x - own) ** 2), 0) AS score
    FROM centred GROUP BY feature HAVING count(DISTINCT churn) = 2
)
SELECT feature, score, (row_number() OVER (ORDER BY round(score, 9) DESC NULLS LAST, feature))::INT AS feature_rank,
       feature_rank <= 15 AS selected
FROM features LEFT JOIN scores USING (feature)
