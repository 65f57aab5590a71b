SELECT column_name, category, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::INT AS category_rank
FROM (
    SELECT feature AS column_name, text AS category FROM customer_cells WHERE NOT is_number
    UNION ALL SELECT 'churn', churn FROM subscribers
)
WHERE category IS NOT NULL GROUP BY column_name, category
