SELECT customer_id, tenure * monthly_charges AS clv,
       total_charges / nullif(tenure + 1, 0) AS avg_monthly_charges,
       monthly_charges / nullif(tenure + 1, 0) AS charge_per_tenure,
       total_charges / nullif(clv + 1, 0) AS charges_ratio,
       tenure / nullif(monthly_charges + 1, 0) AS tenure_charge_ratio,
       basic + premium + streaming AS service_count, premium AS premium_count, streaming AS streaming_count,
       (premium > 0)::INT AS has_premium, (streaming > 0)::INT AS has_streaming,
       if(contract IN ('One year', 'Two year'), 1, 0) AS is_long_term,
       if(senior_citizen = 1 AND monthly_charges > (SELECT median(monthly_charges) FROM customers), 1, 0) AS senior_high_charges
FROM (
    SELECT *,
           len([s FOR s IN [phone_service, multiple_lines] IF s = 'Yes'])::INT
               + if(internet_service IN ('DSL', 'Fiber optic'), 1, 0) AS basic,
           len([s FOR s IN [online_security, online_backup, device_protection, tech_support] IF s = 'Yes'])::INT AS premium,
           len([s FOR s IN [streaming_tv, streaming_movies] IF s = 'Yes'])::INT AS streaming
    FROM customers
)
