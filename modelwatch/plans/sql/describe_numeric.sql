SELECT feature AS column_name, count(number) AS value_count, count(c.position) - count(number) AS missing_count,
       avg(number) AS mean, stddev_samp(number) AS std, min(number) AS minimum, quantile_cont(number, 0.25) AS q25,
       quantile_cont(number, 0.5) AS q50, quantile_cont(number, 0.75) AS q75, max(number) AS maximum
FROM features f LEFT JOIN customer_cells c USING (feature)
WHERE f.is_number GROUP BY feature
