"""Column roles, allowed values and input table schemas."""

ID_COLUMN = "customer_id"
TARGET_COLUMN = "churn"
LABEL_COLUMN = "label"

# Maps the header names in a delivered customer file to standardised column names.
EXPORT_COLUMNS = {
    "customerID": "customer_id",
    "gender": "gender",
    "SeniorCitizen": "senior_citizen",
    "Partner": "partner",
    "Dependents": "dependents",
    "tenure": "tenure",
    "PhoneService": "phone_service",
    "MultipleLines": "multiple_lines",
    "InternetService": "internet_service",
    "OnlineSecurity": "online_security",
    "OnlineBackup": "online_backup",
    "DeviceProtection": "device_protection",
    "TechSupport": "tech_support",
    "StreamingTV": "streaming_tv",
    "StreamingMovies": "streaming_movies",
    "Contract": "contract",
    "PaperlessBilling": "paperless_billing",
    "PaymentMethod": "payment_method",
    "MonthlyCharges": "monthly_charges",
    "TotalCharges": "total_charges",
    "Churn": "churn",
}

CUSTOMER_COLUMNS = tuple(EXPORT_COLUMNS.values())
FEATURES = tuple(
    name for name in CUSTOMER_COLUMNS if name not in (ID_COLUMN, TARGET_COLUMN)
)
CONTINUOUS_FEATURES = ("tenure", "monthly_charges", "total_charges")
NUMERIC_FEATURES = ("senior_citizen", *CONTINUOUS_FEATURES)
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if name not in NUMERIC_FEATURES)

METRICS = ("accuracy", "precision_score", "recall_score", "f1_score", "roc_auc")
STAGES = ("staging", "production", "archived")
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
ALERT_TYPES = (
    "DATA_DRIFT",
    "MODEL_DEGRADATION",
    "THRESHOLD_BREACH",
    "SYSTEM_ERROR",
    "INFRASTRUCTURE",
)

_STORAGE_TYPES = {"senior_citizen": "int", "tenure": "int", "monthly_charges": "double"}
_FEATURE_FIELDS = ", ".join(
    f"{name} {_STORAGE_TYPES.get(name, 'string')}" for name in FEATURES
)
_METRIC_FIELDS = ", ".join(f"{name} double" for name in METRICS)
_PARAMS_TYPE = "array<struct<param string, setting string>>"

TABLE_SCHEMAS = {
    "subscribers": f"customer_id bigint, {_FEATURE_FIELDS}, churn string",
    "export_files": "file_path string, delivered_at timestamp_ntz, csv_text string",
    "scoring_requests": (
        "request_id bigint, batch_id bigint, requested_at timestamp_ntz, model_id string, "
        f"customer_id bigint, {_FEATURE_FIELDS}"
    ),
    "prediction_log": (
        "prediction_id bigint, model_id string, batch_id bigint, customer_id bigint, "
        "scored_at timestamp_ntz, predicted int, probability double, class_scores array<double>, "
        "actual int, latency_ms int"
    ),
    "metric_snapshots": (
        f"snapshot_id bigint, model_id string, logged_at timestamp_ntz, {_METRIC_FIELDS}, data_size bigint"
    ),
    "alert_log": (
        "alert_id bigint, alert_type string, severity string, alert_source string, "
        "raised_at timestamp_ntz, title string, message string, metadata_json string"
    ),
    "alert_resolutions": (
        "resolution_id bigint, alert_id bigint, resolved_at timestamp_ntz, resolved_by string"
    ),
    "model_versions": (
        "model_id string, model_name string, model_version string, model_type string, stage string, "
        f"trained_at timestamp_ntz, metrics struct<{_METRIC_FIELDS}>, params {_PARAMS_TYPE}, "
        "feature_columns array<string>, weights array<struct<term string, weight double>>, "
        "created_by string, description string"
    ),
    "model_files": "file_path string, modified_at timestamp_ntz, json_text string",
    "registry_commands": (
        "command_id bigint, issued_at timestamp_ntz, model_id string, command string, "
        "target_stage string, forced boolean"
    ),
    "tracking_runs": (
        "run_id string, experiment_name string, model_type string, run_status string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, artifact_uri string, "
        f"metrics struct<{_METRIC_FIELDS}>, params {_PARAMS_TYPE}, "
        "importances array<struct<feature string, importance double>>"
    ),
    "tuning_trials": (
        "trial_id bigint, study_name string, trial_number int, trial_state string, score double, "
        f"started_at timestamp_ntz, params {_PARAMS_TYPE}"
    ),
}
