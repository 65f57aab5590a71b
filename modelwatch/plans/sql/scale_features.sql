WITH fitted AS (
    SELECT feature, [avg(number), min(number), median(number)] AS centre,
           [coalesce(nullif(s, 0), 1) FOR s IN [
               stddev_pop(number), max(number) - min(number), quantile_cont(number, 0.75) - quantile_cont(number, 0.25)
           ]] AS spread
    FROM customer_cells WHERE is_continuous GROUP BY feature
)
SELECT customer_id,
       (tenure - t.centre[1]) / t.spread[1] AS tenure_standard,
       (tenure - t.centre[2]) / t.spread[2] AS tenure_minmax,
       (tenure - t.centre[3]) / t.spread[3] AS tenure_robust,
       (monthly_charges - m.centre[1]) / m.spread[1] AS monthly_standard,
       (monthly_charges - m.centre[2]) / m.spread[2] AS monthly_minmax,
       (monthly_charges - m.centre[3]) / m.spread[3] AS monthly_robust,
       (total_charges - c.centre[1]) / c.spread[1] AS total_standard,
       (total_charges - c.centre[2]) / c.spread[2] AS total_minmax,
       (total_charges - c.centre[3]) / c.spread[3] AS total_robust
FROM customers
JOIN fitted t ON t.feature = 'tenure'
JOIN fitted m ON m.feature = 'monthly_charges'
JOIN fitted c ON c.feature = 'total_charges'
