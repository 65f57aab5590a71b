WITH spellings AS (
    SELECT column_name, translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS base,
           base IN ('', 'nan', 'null', 'none', 'n/a') AS is_missing, count(*) AS n
    FROM subscribers UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (customer_id, senior_citizen, tenure, monthly_charges))))
    GROUP BY column_name, text
),
text_columns AS (SELECT feature AS column_name FROM features WHERE NOT is_number UNION ALL SELECT 'churn'),
found(check_name, column_name, n) AS (
    SELECT 'disguised_missing', column_name, n FROM spellings WHERE is_missing
    UNION ALL SELECT 'spelling_variants', column_name, sum(n) - max(n)
              FROM spellings SEMI JOIN text_columns USING (column_name) WHERE NOT is_missing GROUP BY column_name, base
    UNION ALL SELECT 'conflicting_labels', 'churn', n FROM (
                  SELECT * EXCLUDE (customer_id, churn), count(*) AS n, count(DISTINCT churn) AS labels
                  FROM subscribers WHERE churn IN ('Yes', 'No') GROUP BY ALL
              ) WHERE labels = 2
    UNION ALL SELECT 'shared_ids', 'customer_id', sum(n) FROM (SELECT *, count(*) AS n FROM subscribers GROUP BY ALL)
              WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
    UNION ALL SELECT unnest(['disguised_missing', 'spelling_variants']), column_name, 0 FROM text_columns
    UNION ALL VALUES ('disguised_missing', 'total_charges', 0), ('conflicting_labels', 'churn', 0), ('shared_ids', 'customer_id', 0)
)
SELECT check_name, column_name, sum(n)::BIGINT AS affected_rows,
       sum(n) / (SELECT greatest(count(*), 1) FROM subscribers) AS affected_share, sum(n) = 0 AS passed
FROM found GROUP BY check_name, column_name
