WITH stored AS (
    SELECT * REPLACE (if(isnan(monthly_charges), NULL, monthly_charges) AS monthly_charges) FROM subscribers
),
figures AS (
    FROM (
        SELECT {kind: lower(typeof(min(COLUMNS(*)))), present: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*))} AS "\0"
        FROM stored
    ) UNPIVOT (f FOR column_name IN (COLUMNS(*)))
),
sized AS (SELECT *, (SELECT count(*) FROM stored) AS row_count FROM figures)
SELECT column_name, CASE f.kind WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string' ELSE f.kind END AS data_type,
       row_count, row_count - f.present AS null_count, 100 * null_count / nullif(row_count, 0) AS null_percent,
       f.different AS distinct_count, f.different + (null_count > 0)::INT AS distinct_with_null,
       if(data_type != 'string' AND f.different > 10, 'numerical', 'categorical') AS kind,
       row_count - (SELECT count(DISTINCT s) FROM stored s) AS duplicate_rows
FROM sized
