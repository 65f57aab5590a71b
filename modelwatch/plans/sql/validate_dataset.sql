WITH size AS (SELECT greatest(count(*), 1) AS n FROM subscribers),
missing AS (
    FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM customers) UNPIVOT (nulls FOR name IN (COLUMNS(*)))
),
ranges(feature, high) AS (VALUES ('tenure', 100), ('monthly_charges', 200), ('total_charges', 10000)),
fenced AS (
    SELECT feature, number, high, quantile_cont(number, 0.25) OVER w AS q1, quantile_cont(number, 0.75) OVER w AS q3
    FROM ranges LEFT JOIN customer_cells USING (feature) WINDOW w AS (PARTITION BY feature)
),
cardinalities AS (
    FROM (
        SELECT count(DISTINCT [COLUMNS(* EXCLUDE (customer_id, senior_citizen, tenure, monthly_charges, total_charges))]) AS "\0"
        FROM subscribers
    ) UNPIVOT (n FOR name IN (COLUMNS(*)))
),
findings(rule, column_name, measure, severity) AS (
    SELECT 'required', name, nulls::DOUBLE, if(nulls > 0, 'error', 'ok') FROM missing
    WHERE name IN ('customer_id', 'tenure', 'monthly_charges', 'total_charges', 'churn')
    UNION ALL
    SELECT 'missing', name, 100 * nulls / n AS m, if(m > 30, 'warning', 'ok') FROM missing, size
    UNION ALL
    SELECT 'duplicates', '*', m, if(m > 0, 'warning', 'ok')
    FROM (SELECT count(*) - count(DISTINCT s) AS m FROM subscribers s)
    UNION ALL
    SELECT 'range', feature, 100 * count(*) FILTER (number NOT BETWEEN 0 AND high) / count(*) AS m,
           CASE WHEN m > 5 THEN 'error' WHEN m > 0 THEN 'warning' ELSE 'ok' END
    FROM fenced GROUP BY feature
    UNION ALL
    SELECT 'cardinality', name, n, if(n > if(name = 'gender', 3, 50), 'warning', 'ok') FROM cardinalities
    UNION ALL
    SELECT 'imbalance', 'churn', coalesce(avg((churn = 'Yes')::INT), 0) AS m,
           CASE WHEN m NOT BETWEEN 0.05 AND 0.95 THEN 'severe' WHEN m NOT BETWEEN 0.1 AND 0.9 THEN 'warning' ELSE 'ok' END
    FROM subscribers
    UNION ALL
    SELECT 'outliers', feature,
           100 * count(*) FILTER (number < q1 - 1.5 * (q3 - q1) OR number > q3 + 1.5 * (q3 - q1))
               / greatest(count(number), 1) AS m,
           if(m > 10, 'warning', 'ok')
    FROM fenced GROUP BY feature
)
FROM findings
UNION ALL
SELECT 'verdict', '*', count(*), if(count(*) > 0, 'error', 'ok') FROM findings WHERE severity = 'error'
