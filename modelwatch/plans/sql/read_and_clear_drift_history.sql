WITH aged AS (SELECT *, row_number() OVER (ORDER BY checked_at DESC, batch_id DESC) AS age FROM batch_drift)
SELECT reading, (row_number() OVER (PARTITION BY reading ORDER BY age DESC))::INT AS history_position, aged.* EXCLUDE (age)
FROM (VALUES ('kept', 100), ('recent', 10), ('after_clear', 1)) AS asked(reading, reports) JOIN aged ON age <= reports
