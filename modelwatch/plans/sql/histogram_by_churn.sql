WITH ranged AS (
    SELECT feature, number, churn, min(number) OVER w AS low, max(number) OVER w AS high
    FROM customer_cells WHERE is_continuous AND number IS NOT NULL AND churn IN ('Yes', 'No')
    WINDOW w AS (PARTITION BY feature)
)
SELECT feature, if(high = low, 0, least(floor(round(20 * (number - low) / (high - low), 9)), 19))::INT AS bin,
       low AS lowest, (high - low) / 20 AS bin_width,
       count(*) FILTER (churn = 'Yes') AS churned, count(*) FILTER (churn = 'No') AS stayed
FROM ranged GROUP BY ALL
