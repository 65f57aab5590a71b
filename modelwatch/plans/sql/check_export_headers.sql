WITH checked AS (
    SELECT file_path,
           (SELECT count(*) FROM export_lines l WHERE l.file_path = h.file_path AND position > 1) AS data_lines,
           list_sort([name FOR name IN expected IF name NOT IN header]) AS missing_columns,
           list_sort(list_distinct([name FOR name IN header IF name NOT IN expected])) AS unexpected_columns,
           list_sort([name FOR name IN expected IF len([x FOR x IN header IF x = name]) > 1]) AS repeated_columns
    FROM export_headers h
)
SELECT *, CASE WHEN len(missing_columns) + len(repeated_columns) > 0 THEN 'error'
               WHEN data_lines = 0 THEN 'empty'
               WHEN len(unexpected_columns) > 0 THEN 'warning' ELSE 'ok' END AS verdict
FROM checked
