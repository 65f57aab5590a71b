WITH edged AS (
    SELECT *,
           (SELECT list_sort(list_distinct(quantile_cont(monthly_charges, [0, 0.25, 0.5, 0.75, 1]))) FROM customers) AS quartiles,
           min(total_charges) OVER () AS low, max(total_charges) OVER () AS high
    FROM customers
)
SELECT customer_id,
       CASE WHEN tenure BETWEEN 0 AND 100 THEN len([e FOR e IN [12, 24, 48, 72] IF e < tenure]) END::INT AS tenure_bin,
       CASE WHEN monthly_charges IS NOT NULL
            THEN len([e FOR e IN quartiles[2:] IF e < monthly_charges]) END::INT AS monthly_charges_bin,
       CASE WHEN total_charges IS NOT NULL
            THEN len([k FOR k IN [1, 2, 3] IF low + (high - low) * k / 4 < total_charges]) END::INT AS total_charges_bin
FROM edged
