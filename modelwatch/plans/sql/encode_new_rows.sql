WITH codes AS (
    SELECT DISTINCT feature, text, (dense_rank() OVER (PARTITION BY feature ORDER BY text) - 1)::INT AS code
    FROM customer_cells WHERE NOT is_number AND text IS NOT NULL
),
coded AS (
    SELECT request_id, list(coalesce(code, -1) ORDER BY position) AS c,
           (count(text) - count(code))::INT AS unseen_count
    FROM request_cells LEFT JOIN codes USING (feature, text) WHERE NOT is_number GROUP BY request_id
)
SELECT request_id, c[1] AS gender, c[2] AS partner, c[3] AS dependents, c[4] AS phone_service, c[5] AS multiple_lines,
       c[6] AS internet_service, c[7] AS online_security, c[8] AS online_backup, c[9] AS device_protection,
       c[10] AS tech_support, c[11] AS streaming_tv, c[12] AS streaming_movies, c[13] AS contract,
       c[14] AS paperless_billing, c[15] AS payment_method, unseen_count
FROM coded
