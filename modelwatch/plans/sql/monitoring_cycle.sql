WITH drift AS (
    SELECT count(*)::INT AS drifted_features, count(*) / 19 > 0.15 AS drift_detected
    FROM two_sample_tests JOIN features USING (feature)
    WHERE comparison = 'requests' AND method = if(is_continuous, 'ks', 'chi2') AND p_value < 0.05
),
recent AS (
    SELECT list(reading ORDER BY logged_at DESC, snapshot_id DESC)[:10] AS newest_first
    FROM readings WHERE metric = 'accuracy' GROUP BY model_id HAVING count(*) > 1
)
SELECT *,
       (SELECT count(*) FROM alerts) + drift_detected::INT AS total_alerts,
       (SELECT count(*) FROM alerts ANTI JOIN alert_resolutions USING (alert_id)) + drift_detected::INT AS active_alerts,
       (SELECT count(*) FROM recent WHERE newest_first[1] > newest_first[-1]) AS models_increasing,
       (SELECT count(*) FROM recent WHERE newest_first[1] <= newest_first[-1]) AS models_decreasing
FROM drift
