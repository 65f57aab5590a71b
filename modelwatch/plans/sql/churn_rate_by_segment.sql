SELECT (2 - grouping(c) - grouping(i))::INT AS depth, coalesce(c, '*') AS contract, coalesce(i, '*') AS internet_service,
       count(*) AS customers, count(*) FILTER (churn = 'Yes') AS churned, churned / customers AS churn_rate,
       CASE WHEN churn_rate NOT BETWEEN 0.05 AND 0.95 THEN 'severe'
            WHEN churn_rate NOT BETWEEN 0.1 AND 0.9 THEN 'warning' ELSE 'ok' END AS imbalance
FROM (SELECT coalesce(contract, '(null)') AS c, coalesce(internet_service, '(null)') AS i, churn FROM subscribers)
WHERE churn IS NOT NULL GROUP BY ROLLUP (c, i) HAVING count(*) > 0
