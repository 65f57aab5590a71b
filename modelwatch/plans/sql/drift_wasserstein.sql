WITH counts AS (
    SELECT month_start, feature, number, count(number) FILTER (is_reference) AS r, count(number) FILTER (NOT is_reference) AS c
    FROM monthly_samples WHERE is_continuous GROUP BY ALL
),
steps AS (
    SELECT *, coalesce(lead(number) OVER upto - number, 0) AS width,
           abs(sum(r) OVER upto / nullif(sum(r) OVER whole, 0) - sum(c) OVER upto / nullif(sum(c) OVER whole, 0)) AS gap
    FROM counts WINDOW whole AS (PARTITION BY month_start, feature), upto AS (PARTITION BY month_start, feature ORDER BY number)
)
SELECT month_start, feature, sum(r)::BIGINT AS reference_count, sum(c)::BIGINT AS current_count, sum(gap * width) AS distance
FROM steps GROUP BY month_start, feature
