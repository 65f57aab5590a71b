WITH checked AS (
    SELECT *, (SELECT list(feature) FROM features) AS known, [
        {name: 'accuracy', reading: metrics.accuracy, floor: 0.75},
        {name: 'precision_score', reading: metrics.precision_score, floor: 0.7},
        {name: 'recall_score', reading: metrics.recall_score, floor: 0.7},
        {name: 'f1_score', reading: metrics.f1_score, floor: 0.7},
        {name: 'roc_auc', reading: metrics.roc_auc, floor: 0.8}
    ] AS gates
    FROM model_versions WHERE stage = 'production'
)
SELECT model_id, model_name,
       CASE WHEN weights IS NULL THEN 'absent'
            WHEN len([w FOR w IN weights IF isfinite(w.weight)]) = greatest(len(weights), 1) THEN 'weights'
            ELSE 'broken' END AS artifact,
       list_sort(list_distinct([f FOR f IN coalesce(feature_columns, []) IF f NOT IN known])) AS unknown_features,
       [g.name FOR g IN gates IF (isfinite(g.reading) AND g.reading >= g.floor) IS NOT TRUE] AS failing_metrics,
       CASE WHEN artifact = 'broken' OR unknown_features != [] OR failing_metrics != [] THEN 'unfit'
            WHEN artifact = 'absent' THEN 'unverified' ELSE 'healthy' END AS verdict
FROM checked
