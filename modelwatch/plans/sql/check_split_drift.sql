WITH sides AS (
    SELECT feature, count(number) FILTER (NOT is_test) AS train_count, count(number) FILTER (is_test) AS test_count,
           avg(number) FILTER (NOT is_test) AS train_mean, avg(number) FILTER (is_test) AS test_mean
    FROM features f
    LEFT JOIN (SELECT *, coalesce(customer_id % 5 = 0, false) AS is_test FROM customer_cells) USING (feature)
    WHERE f.is_number GROUP BY feature
)
SELECT sides.*, statistic, p_value, coalesce(p_value < 0.05, false) AS drifted
FROM sides LEFT JOIN (FROM two_sample_tests WHERE comparison = 'splits' AND method = 'ks') USING (feature)
