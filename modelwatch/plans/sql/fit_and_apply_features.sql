WITH fitted AS (
    SELECT {mean: avg(COLUMNS(*)), std: coalesce(nullif(stddev_pop(COLUMNS(*)), 0), 1)} AS "\0",
           median(monthly_charges) AS median_charge,
           list_sort(list_distinct(quantile_cont(monthly_charges, [0, 0.25, 0.5, 0.75, 1]))) AS edges
    FROM (
        SELECT tenure, monthly_charges, total_charges, tenure * monthly_charges AS clv,
               total_charges / nullif(tenure + 1, 0) AS average
        FROM customers
    )
)
SELECT request_id,
       (tenure - f.tenure.mean) / f.tenure.std AS z_tenure,
       (monthly_charges - f.monthly_charges.mean) / f.monthly_charges.std AS z_monthly_charges,
       (total_charges - f.total_charges.mean) / f.total_charges.std AS z_total_charges,
       (tenure * monthly_charges - f.clv.mean) / f.clv.std AS z_clv,
       (total_charges / nullif(tenure + 1, 0) - f.average.mean) / f.average.std AS z_avg_monthly_charges,
       z_tenure * z_monthly_charges AS interaction,
       CASE WHEN monthly_charges BETWEEN f.edges[1] AND f.edges[-1]
            THEN len([e FOR e IN f.edges[2:] IF e < monthly_charges]) END::INT AS charge_bin,
       if(senior_citizen = 1 AND monthly_charges > f.median_charge, 1, 0) AS senior_high_charges
FROM (SELECT *, (SELECT fitted FROM fitted) AS f FROM requests)
