SELECT stage, folder, d.document IS NOT NULL AS readable, model_id, model_type, d.document ->> 'promoted_from' AS promoted_from,
       try_cast(coalesce(registered_text, d.document ->> 'promotion_timestamp') AS TIMESTAMP) AS registered_at,
       accuracy,
       coalesce(d.document ->> '$.performance_metrics.precision', d.document ->> '$.metrics.precision')::DOUBLE AS precision_score,
       coalesce(d.document ->> '$.performance_metrics.recall', d.document ->> '$.metrics.recall')::DOUBLE AS recall_score,
       f1_score,
       coalesce(d.document ->> '$.performance_metrics.roc_auc', d.document ->> '$.metrics.roc_auc')::DOUBLE AS roc_auc,
       json_array_length(d.document, '$.feature_columns')::INT AS feature_count,
       CASE WHEN readable THEN coalesce((d.document ->> 'stage') != stage OR model_id != folder, false) END AS misfiled
FROM model_documents d LEFT JOIN model_records USING (stage, folder)
