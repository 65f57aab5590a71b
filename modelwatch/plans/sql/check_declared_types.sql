WITH declared(field, pattern, required) AS (VALUES
    ('customerID', NULL, true), ('Churn', NULL, true),
    ('SeniorCitizen', '[+-]?\d+', false), ('tenure', '[+-]?\d+', true),
    ('MonthlyCharges', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', true),
    ('TotalCharges', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', true)
),
cells AS (
    SELECT h.file_path, field, pattern, required, trim(l.fields[list_position(header, field)], ' ') AS text
    FROM export_headers h
    JOIN declared ON len([name FOR name IN header IF name = field]) = 1
    LEFT JOIN export_lines l ON l.file_path = h.file_path AND position > 1 AND sound AND len(l.fields) = len(header)
)
SELECT file_path, field, count(text) AS checked, count(*) FILTER (text = '') AS blank,
       count(*) FILTER (text != '' AND NOT regexp_full_match(text, pattern)) AS mistyped,
       mistyped = 0 AND (blank = 0 OR NOT required) AS passed
FROM cells GROUP BY file_path, field, required
