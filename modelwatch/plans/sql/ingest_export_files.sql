WITH arranged AS (
    SELECT [nullif(fields[list_position(header, name)], '') FOR name IN expected] AS f
    FROM export_lines JOIN export_headers USING (file_path)
    WHERE position > 1 AND sound AND len(fields) = len(header)
      AND list_sort([name FOR name IN header IF name IN expected]) = list_sort(expected)
),
typed AS (
    SELECT DISTINCT f[1] AS customer_id, f[2] AS gender, try_cast(f[3] AS INT) AS senior_citizen, f[4] AS partner,
           f[5] AS dependents, try_cast(f[6] AS INT) AS tenure, f[7] AS phone_service, f[8] AS multiple_lines,
           f[9] AS internet_service, f[10] AS online_security, f[11] AS online_backup, f[12] AS device_protection,
           f[13] AS tech_support, f[14] AS streaming_tv, f[15] AS streaming_movies, f[16] AS contract,
           f[17] AS paperless_billing, f[18] AS payment_method, try_cast(f[19] AS DOUBLE) AS monthly_charges,
           CASE WHEN isfinite(try_cast(f[20] AS DOUBLE)) THEN try_cast(f[20] AS DOUBLE) END AS total_charges,
           f[21] AS churn
    FROM arranged
    WHERE regexp_full_match(f[3], ' *[+-]?\d+ *') AND senior_citizen IS NOT NULL
      AND regexp_full_match(f[6], ' *[+-]?\d+ *') AND tenure IS NOT NULL
      AND (f[19] IS NULL OR isfinite(monthly_charges))
)
SELECT * REPLACE (coalesce(total_charges, CASE WHEN tenure = 0 THEN 0 END) AS total_charges) FROM typed
