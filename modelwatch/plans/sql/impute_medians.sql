SELECT request_id,
       coalesce(senior_citizen, (SELECT median(senior_citizen::DOUBLE) FROM customers)) AS senior_citizen,
       coalesce(tenure, (SELECT median(tenure::DOUBLE) FROM customers)) AS tenure,
       coalesce(monthly_charges, (SELECT median(monthly_charges) FROM customers)) AS monthly_charges,
       coalesce(total_charges, (SELECT median(total_charges) FROM customers)) AS total_charges,
       (4 - list_count([r.senior_citizen, r.tenure, r.monthly_charges, r.total_charges]))::INT AS missing_count
FROM requests r
