WITH drifted AS (SELECT hour AS window_start, feature FROM drifted_in_group),
hours AS (SELECT date_trunc('hour', requested_at) AS window_start, count(*) AS request_count FROM requests GROUP BY ALL)
SELECT window_start, request_count,
       coalesce(list(feature ORDER BY feature) FILTER (feature IS NOT NULL), []) AS drifted_features,
       count(feature) / 19 AS drift_share,
       CASE WHEN drift_share > 0.25 THEN 'HIGH' WHEN drift_share > 0.15 THEN 'MEDIUM' ELSE 'NONE' END AS severity,
       row_number() OVER (ORDER BY window_start DESC) <= 100 AS in_history
FROM hours LEFT JOIN drifted USING (window_start) GROUP BY window_start, request_count
