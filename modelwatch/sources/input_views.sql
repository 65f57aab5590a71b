-- The input tables with their numbers read and their copies removed.
WITH RECURSIVE customers AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS monthly_charges,
        CASE WHEN isfinite(try_cast(total_charges AS DOUBLE)) THEN try_cast(total_charges AS DOUBLE) END AS total_charges
    )
    FROM subscribers
),
requests AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS monthly_charges,
        CASE WHEN isfinite(try_cast(total_charges AS DOUBLE)) THEN try_cast(total_charges AS DOUBLE) END AS total_charges
    )
    FROM scoring_requests
),
predictions AS (SELECT DISTINCT * FROM prediction_log),
alerts AS (SELECT DISTINCT * FROM alert_log),

-- The features, and both customer tables with one row per cell.
features AS (
    SELECT feature, position,
           feature IN ('tenure', 'monthly_charges', 'total_charges') AS is_continuous,
           is_continuous OR feature = 'senior_citizen' AS is_number
    FROM unnest([
        'gender', 'senior_citizen', 'partner', 'dependents', 'tenure', 'phone_service', 'multiple_lines',
        'internet_service', 'online_security', 'online_backup', 'device_protection', 'tech_support',
        'streaming_tv', 'streaming_movies', 'contract', 'paperless_billing', 'payment_method',
        'monthly_charges', 'total_charges'
    ]) WITH ORDINALITY AS listed(feature, position)
),
customer_cells AS (
    SELECT *, CASE WHEN is_number THEN try_cast(text AS DOUBLE) END AS number
    FROM (
        SELECT customer_id, churn, least(senior_citizen, tenure, monthly_charges, total_charges) AS lowest,
               senior_citizen + tenure + monthly_charges + total_charges IS NOT NULL AS has_all_numbers,
               COLUMNS(* EXCLUDE (customer_id, churn))::VARCHAR
        FROM customers
    ) UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (customer_id, churn, lowest, has_all_numbers))))
    JOIN features USING (feature)
),
request_cells AS (
    SELECT *, CASE WHEN is_number THEN try_cast(text AS DOUBLE) END AS number
    FROM (
        SELECT request_id, batch_id, requested_at,
               COLUMNS(* EXCLUDE (request_id, batch_id, requested_at, model_id, customer_id))::VARCHAR
        FROM requests
    ) UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (request_id, batch_id, requested_at))))
    JOIN features USING (feature)
),

-- Finite metric values, one per row.
readings AS (
    SELECT * FROM metric_snapshots
    UNPIVOT (reading FOR metric IN (accuracy, precision_score, recall_score, f1_score, roc_auc))
    WHERE isfinite(reading)
),

-- The folder registry: every metadata file, and the readable ones with their values.
model_documents AS (
    SELECT split_part(file_path, '/', 2) AS stage, split_part(file_path, '/', 3) AS folder, file_path, modified_at,
           CASE WHEN json_type(try_cast(json_text AS JSON)) = 'OBJECT' THEN try_cast(json_text AS JSON) END AS document
    FROM model_files
    WHERE regexp_full_match(file_path, 'models/(staging|production|archived)/[^/]+/metadata\.json')
),
model_records AS (
    SELECT *,
           document ->> 'model_id' AS model_id,
           document ->> 'model_type' AS model_type,
           document ->> 'registered_at' AS registered_text,
           coalesce(document ->> '$.performance_metrics.accuracy', document ->> '$.metrics.accuracy')::DOUBLE AS accuracy,
           coalesce(document ->> '$.performance_metrics.f1_score', document ->> '$.metrics.f1_score')::DOUBLE AS f1_score
    FROM model_documents
    WHERE document IS NOT NULL
),

-- Delivered files: their non-empty lines split into fields, and their headers.
export_lines AS (
    SELECT file_path, position, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS sound,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
        FROM (
            SELECT file_path, [l FOR l IN regexp_split_to_array(ltrim(csv_text, chr(65279)), '\r?\n') IF l != ''] AS lines
            FROM export_files
        )
    )
),
export_headers AS (
    SELECT f.file_path, coalesce([trim(name, ' ') FOR name IN fields], []) AS header, [
        'customerID', 'gender', 'SeniorCitizen', 'Partner', 'Dependents', 'tenure', 'PhoneService', 'MultipleLines',
        'InternetService', 'OnlineSecurity', 'OnlineBackup', 'DeviceProtection', 'TechSupport', 'StreamingTV',
        'StreamingMovies', 'Contract', 'PaperlessBilling', 'PaymentMethod', 'MonthlyCharges', 'TotalCharges', 'Churn'
    ] AS expected
    FROM export_files f LEFT JOIN export_lines l ON l.file_path = f.file_path AND position = 1
),

-- Each prediction with a known outcome, once for every class that it involves.
class_mentions AS (
    SELECT *, unnest(list_distinct([actual, predicted])) AS class
    FROM predictions WHERE actual IS NOT NULL AND predicted IS NOT NULL
),

-- The alerts that pass the rate limit, found one after the other.
serious_alerts AS (FROM alerts WHERE severity IN ('MEDIUM', 'HIGH', 'CRITICAL')),
sent_alerts(alert_type, alert_source, raised_at, alert_id) AS (
    SELECT alert_type, alert_source, min(raised_at), first(alert_id ORDER BY raised_at, alert_id)
    FROM serious_alerts GROUP BY alert_type, alert_source
    UNION ALL
    SELECT a.alert_type, a.alert_source, min(a.raised_at), first(a.alert_id ORDER BY a.raised_at, a.alert_id)
    FROM sent_alerts s
    JOIN serious_alerts a ON a.alert_type = s.alert_type AND a.alert_source IS NOT DISTINCT FROM s.alert_source
    WHERE a.raised_at >= s.raised_at + to_minutes(
        CASE s.alert_type WHEN 'DATA_DRIFT' THEN 30 WHEN 'MODEL_DEGRADATION' THEN 60 WHEN 'SYSTEM_ERROR' THEN 5 ELSE 15 END
    )
    GROUP BY a.alert_type, a.alert_source
),

-- Each month's requests next to all customers.
monthly_samples AS (
    SELECT date_trunc('month', requested_at)::DATE AS month_start, false AS is_reference, feature, is_continuous, text, number
    FROM request_cells
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT date_trunc('month', requested_at)::DATE) FROM requests)), true,
           feature, is_continuous, text, number
    FROM customer_cells
),

-- The features that differ from the customers in each hour's and each batch's requests.
grouped_requests AS NOT MATERIALIZED (
    SELECT *, sum(c) OVER (PARTITION BY hour, batch_id, feature ORDER BY number) AS c_upto,
           sum(c) OVER (PARTITION BY hour, batch_id, feature) AS m
    FROM (
        SELECT date_trunc('hour', requested_at) AS hour, batch_id, feature, is_continuous, text, number, count(*) AS c
        FROM request_cells WHERE text IS NOT NULL
        GROUP BY GROUPING SETS (hour, batch_id), feature, is_continuous, text, number
    )
),
customer_values AS (
    SELECT feature, text, number, count(*) AS r, sum(count(*)) OVER (PARTITION BY feature ORDER BY number) AS r_upto
    FROM customer_cells WHERE text IS NOT NULL GROUP BY feature, text, number
),
customer_totals AS (SELECT feature, sum(r) AS n, count(*) AS kinds FROM customer_values GROUP BY feature),
drifted_in_group AS (
    SELECT hour, batch_id, feature FROM (
        SELECT hour, batch_id, c.feature, sqrt(n * m / (n + m)) * max(greatest(
                   abs(coalesce(upto.r_upto, 0) / n - c_upto / m), abs(coalesce(below.r_upto, 0) / n - (c_upto - c.c) / m)
               )) AS x
        FROM grouped_requests c JOIN customer_totals USING (feature)
        ASOF LEFT JOIN customer_values upto ON upto.feature = c.feature AND upto.number <= c.number
        ASOF LEFT JOIN customer_values below ON below.feature = c.feature AND below.number < c.number
        WHERE is_continuous GROUP BY hour, batch_id, c.feature, n, m
    )
    WHERE x > 1 AND 2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * x * x) FOR k IN range(1, 20)]) < 0.05
    UNION ALL
    SELECT hour, batch_id, feature FROM (
        SELECT hour, batch_id, feature, (kinds + count(*) - count(r) - 1) / 2 AS a,
               (n + m) ** 2 / (n * m) * (sum(c * c / (coalesce(r, 0) + c)) - m * m / (n + m)) / 2 AS x
        FROM grouped_requests JOIN customer_totals USING (feature) LEFT JOIN customer_values USING (feature, text)
        WHERE NOT is_continuous GROUP BY hour, batch_id, feature, n, m, kinds
    )
    WHERE CASE WHEN a = 0 OR x <= a THEN false WHEN x > 2 * a + 50 THEN true
               ELSE list_sum([exp((a + k) * ln(x) - x - lgamma(a + k + 1)) FOR k IN range((2 * x)::INT + 50)]) > 0.95 END
),
batch_drift AS (
    SELECT batch_id, checked_at, coalesce(list(feature ORDER BY feature) FILTER (feature IS NOT NULL), []) AS drifted_features,
           count(feature) / 19 AS drift_share,
           CASE WHEN drift_share > 0.25 THEN 'HIGH' WHEN drift_share > 0.15 THEN 'MEDIUM' ELSE 'NONE' END AS severity
    FROM (SELECT batch_id, max(requested_at) AS checked_at FROM requests GROUP BY ALL)
    LEFT JOIN drifted_in_group USING (batch_id) GROUP BY batch_id, checked_at
),

-- Both two-sample tests for three comparisons: requests with customers, the test split with the other
-- customers, and each model's later outcomes with its earlier ones.
samples(comparison, subject, feature, is_reference, text, number) AS NOT MATERIALIZED (
    SELECT 'requests', '', feature, true, text, number FROM customer_cells
    UNION ALL SELECT 'requests', '', feature, false, text, number FROM request_cells
    UNION ALL SELECT 'splits', '', feature, coalesce(customer_id % 5 != 0, true), text, number FROM customer_cells
    UNION ALL SELECT 'outcomes', model_id, feature, scored_at < '2025-03-01', class::VARCHAR, class
              FROM predictions UNPIVOT (class FOR feature IN (actual, predicted))
),
sample_cells AS (
    SELECT *, sum(r) OVER whole AS n, sum(c) OVER whole AS m, sum(r) OVER upto AS r_upto, sum(c) OVER upto AS c_upto,
           (r + c) * n / (n + m) AS r_expected, (r + c) * m / (n + m) AS c_expected
    FROM (
        SELECT * EXCLUDE (is_reference), count(*) FILTER (is_reference) AS r, count(*) FILTER (NOT is_reference) AS c
        FROM samples WHERE text IS NOT NULL GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY comparison, subject, feature),
           upto AS (PARTITION BY comparison, subject, feature ORDER BY number)
),
sample_statistics AS (
    SELECT comparison, subject, feature, max(abs(r_upto / n - c_upto / m)) AS ks, ks * sqrt(n * m / (n + m)) AS z,
           sum((r - r_expected) ** 2 / r_expected + (c - c_expected) ** 2 / c_expected) AS chi2,
           chi2 / 2 AS x, (count(*) - 1) / 2 AS a
    FROM sample_cells WHERE n > 0 AND m > 0 GROUP BY comparison, subject, feature, n, m
),
two_sample_tests AS (
    SELECT comparison, subject, feature, 'ks' AS method, ks AS statistic,
           if(z < 0.1, 1, greatest(2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 100)]), 1e-6)) AS p_value
    FROM sample_statistics
    UNION ALL
    SELECT comparison, subject, feature, 'chi2', chi2,
           CASE WHEN a = 0 OR x = 0 THEN 1 WHEN x > 2 * a + 50 THEN 1e-6
                ELSE greatest(1 - list_sum([exp((a + k) * ln(x) - x - lgamma(a + k + 1)) FOR k IN range((2 * x)::INT + 50)]), 1e-6)
           END
    FROM sample_statistics
)
