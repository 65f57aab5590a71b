WITH indicators AS (
    SELECT DISTINCT feature, text, (dense_rank() OVER (ORDER BY position, text) - 1)::INT AS indicator
    FROM customer_cells WHERE NOT is_number AND text IS NOT NULL
)
SELECT request_id, (SELECT count(*) FROM indicators)::INT AS width,
       coalesce(list(indicator ORDER BY indicator) FILTER (indicator IS NOT NULL), []) AS ones
FROM request_cells LEFT JOIN indicators USING (feature, text) GROUP BY request_id
