SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code
FROM (
    SELECT feature AS column_name, coalesce(text, 'nan') AS category FROM customer_cells WHERE NOT is_number
    UNION SELECT 'churn', churn FROM subscribers WHERE churn IS NOT NULL
)
