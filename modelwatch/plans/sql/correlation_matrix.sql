WITH names AS (
    FROM unnest(['senior_citizen', 'tenure', 'monthly_charges', 'total_charges', 'churn']) WITH ORDINALITY AS n(name, place)
),
vectors AS (
    SELECT [senior_citizen, tenure, monthly_charges, total_charges, CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END] AS v
    FROM customers
    UNION ALL SELECT []
)
SELECT a.name AS column_a, b.name AS column_b, count(v[a.place] + v[b.place]) AS pair_count,
       nullif(corr(v[a.place], v[b.place]), 'NaN'::DOUBLE) AS correlation
FROM names a, names b, vectors GROUP BY ALL
