WITH scores AS (
    SELECT model_id, actual, unnest(class_scores) AS score, (generate_subscripts(class_scores, 1) - 1)::INT AS class_index
    FROM predictions WHERE actual IS NOT NULL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_id, class_index ORDER BY score)
                  + (count(*) OVER (PARTITION BY model_id, class_index, score) - 1) / 2 AS midrank
    FROM scores WHERE isfinite(score)
),
areas AS (
    SELECT model_id, class_index, count(*) FILTER (actual = class_index) AS positives, count(*) - positives AS negatives,
           (avg(midrank) FILTER (actual = class_index) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc
    FROM ranked GROUP BY model_id, class_index
)
SELECT *, avg(roc_auc) OVER w AS macro_auc,
       sum(roc_auc * positives) OVER w / sum(positives) FILTER (roc_auc IS NOT NULL) OVER w AS weighted_auc
FROM areas WINDOW w AS (PARTITION BY model_id)
