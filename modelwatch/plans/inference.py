"""Batch inference with registered models and prediction export jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import SERVED_MODEL, DriftRules, PredictionRules
from modelwatch.functions.columns import make_struct
from modelwatch.functions.numbers import as_probability, settled
from modelwatch.operators import scoring
from modelwatch.operators.alerts import build_alerts
from modelwatch.operators.cleaning import (
    parse_numeric_columns,
    require_non_empty,
    deduplicate_by_key,
)
from modelwatch.operators.drift import mean_shifts
from modelwatch.operators.performance import IS_BINARY_PREDICTION, summarize_batches
from modelwatch.operators.registry import get_latest_version
from modelwatch.operators.statistics import summarize
from modelwatch.runtime import (
    checkpoint,
    run_concurrently,
    records_to_dataframe,
    materialize,
    collect_records,
)
from modelwatch.schemas import ID_COLUMN, NUMERIC_FEATURES
from modelwatch.sources.inputs import read_customers, read_table
from modelwatch.sources.model_store import ModelStore, load_artifacts
from modelwatch.sources.monitoring_store import MonitoringStore
from modelwatch.sources.workspace import read_registry
from modelwatch.storage.tables import FILE_FORMATS, OutputFolder

_PREDICTION_SCHEMA = (
    "request_id bigint, batch_id bigint, customer_id bigint, model_id string, "
    "probability_class_0 double, probability_class_1 double, prediction int, requested_at timestamp_ntz"
)


def batch_inference(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_name: str = SERVED_MODEL,
    stage: str = "production",
    version: str | None = None,
    gated: bool = False,
    file_format: str = "parquet",
    cut_off: float = scoring.DECISION_THRESHOLD,
    drift_rules: DriftRules = DriftRules(),
    prediction_rules: PredictionRules = PredictionRules(),
) -> DataFrame:
    """Score all pending requests with one registered model, or return an empty DataFrame if no model matches.

    The registry combines ``model_versions`` with versions updated or trained by other jobs in the same output folder.
    If ``gated`` is set, only requests that passed ``gate_request_batches`` in that folder are scored.

    Upserts ``predictions`` by request and model, ``batch_drift`` by batch and feature, and ``batch_summaries`` by
    model and batch. Raises alerts for batches with an unusual churn rate, input drift or low confidence.
    """
    output_folder = OutputFolder(spark, output)
    predictions_table = output_folder.timed_table(
        "predictions", "requested_at", file_format=file_format
    )
    pending_requests = (
        output_folder.table("requests_to_score").read()
        if gated
        else read_table(spark, data_dir, "scoring_requests")
    )
    requests = parse_numeric_columns(pending_requests)
    model_store = ModelStore(output_folder)
    model_version = get_latest_version(
        model_store.versions(read_table(spark, data_dir, "model_versions")),
        model_name,
        stage,
        version,
    )
    _, model, training_stats = run_concurrently(
        spark,
        lambda: require_non_empty(requests, "requests to score"),
        lambda: model_store.open(model_version),
        lambda: summarize(
            parse_numeric_columns(read_customers(spark, data_dir)),
            NUMERIC_FEATURES,
            parts=2,
        ),
    )
    predictions_table.create(_PREDICTION_SCHEMA)
    if model is None:
        return predictions_table.read(partitions=()).drop("requested_at")

    model_output = model.score(
        requests,
        cut_off,
        fill={name: summary.median for name, summary in training_stats.items()},
    )
    scored_requests = model_output.withColumn("model_id", F.lit(model.model_id)).select(
        "*", *scoring.class_probabilities(F.col("probability"))
    )
    inputs = deduplicate_by_key(requests, "request_id", "batch_id", *NUMERIC_FEATURES)
    predictions, feature_drift = run_concurrently(
        spark,
        lambda: materialize(
            scored_requests.select(
                predictions_table.read(partitions=()).columns
            ).distinct()
        ),
        lambda: materialize(
            mean_shifts(training_stats, inputs, ["batch_id"], drift_rules)
        ),
    )
    summaries = materialize(
        _build_batch_summaries(predictions, feature_drift, prediction_rules)
    )
    run_concurrently(
        spark,
        lambda: predictions_table.upsert(predictions, ["request_id", "model_id"]),
        lambda: output_folder.table("batch_drift").upsert(
            feature_drift, ["batch_id", "feature"]
        ),
        lambda: output_folder.table("batch_summaries", file_format="json").upsert(
            summaries, ["model_id", "batch_id"]
        ),
        lambda: MonitoringStore(output_folder).add_alerts(
            _build_batch_alerts(summaries, drift_rules)
        ),
    )
    return predictions.drop("requested_at")


def _build_batch_summaries(
    predictions: DataFrame, feature_drift: DataFrame, rules: PredictionRules
) -> DataFrame:
    renamed_predictions = predictions.withColumnsRenamed(
        {"prediction": "predicted", "probability_class_1": "probability"}
    )
    batch_drift = feature_drift.groupBy("batch_id").agg(
        F.max("group_score").alias("drift_score")
    )
    return (
        summarize_batches(
            renamed_predictions,
            ["model_id", "batch_id"],
            rules,
            F.max("requested_at").alias("last_request_at"),
        )
        .join(batch_drift, "batch_id")
        .withColumn("drift_detected", F.col("drift_score") > 0)
    )


def _build_batch_alerts(summaries: DataFrame, rules: DriftRules) -> DataFrame:
    checks = F.array(
        make_struct(
            problem="Unusual churn rate",
            kind="THRESHOLD_BREACH",
            found=F.col("rate_alert") != "none",
            critical=F.col("rate_alert") == "critical",
            reading=F.col("churn_rate"),
        ),
        make_struct(
            problem="Drifted inputs",
            kind="DATA_DRIFT",
            found=F.col("drift_detected"),
            critical=settled("drift_score") >= rules.mean_shift_limits[1],
            reading=F.col("drift_score"),
        ),
        make_struct(
            problem="Low confidence",
            kind="THRESHOLD_BREACH",
            found=F.col("low_confidence"),
            critical=False,
            reading=F.col("low_confidence_share"),
        ),
    )
    return build_alerts(
        summaries.select("model_id", "batch_id", "last_request_at", F.inline(checks))
        .filter("found")
        .drop("found"),
        alert_type=F.col("kind"),
        severity=F.when(F.col("critical"), "CRITICAL").otherwise("MEDIUM"),
        source="batch_inference",
        raised_at=F.col("last_request_at"),
        title=F.col("problem"),
        message=F.format_string(
            "%s in batch %d: %.3f", "problem", "batch_id", "reading"
        ),
        subject=["model_id", "batch_id", "last_request_at", "problem"],
    )


def smoke_test_staged_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Smoke test the latest staged version of ``model_name`` on all pending requests without persisting results.

    ``passed`` is true if the model artifact loads or all its weights are finite, there is at least one request,
    and every request receives a valid probability.
    """
    staged_version = get_latest_version(
        read_registry(spark, data_dir, output), model_name, "staging"
    )
    results = collect_records(staged_version.select("model_id"))
    for result in results:
        valid_version = staged_version.filter(
            F.isnull("weights") | scoring.has_valid_weights()
        )
        pending_requests = read_table(spark, data_dir, "scoring_requests").withColumn(
            "model_id", F.lit(result["model_id"])
        )
        aggregations = (
            F.count("*"),
            F.count(as_probability("probability")),
            F.avg("prediction"),
        )
        request_count, scored_count, churn_rate = (
            answer_requests(pending_requests, valid_version, valid_version)
            .agg(*aggregations)
            .first()
        )
        result |= {
            "requests": request_count,
            "answered": scored_count,
            "churn_rate": churn_rate,
            "passed": 0 < scored_count == request_count,
        }
    return records_to_dataframe(
        spark,
        results,
        "model_id string, requests bigint, answered bigint, churn_rate double, passed boolean",
    )


def score_routed_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cut_off: float = scoring.DECISION_THRESHOLD,
) -> DataFrame:
    """Score each request with its requested model or the latest production model, or report the failure reason.

    Scoring uses the model's stored weights or, if it was trained in the output folder, its saved artifact.
    """
    versions = read_registry(spark, data_dir, output)
    servable_versions = versions.filter(
        "weights is not null or artifact_uri is not null"
    )
    requests = read_table(spark, data_dir, "scoring_requests")
    return answer_requests(requests, versions, servable_versions, cut_off).drop(
        "model_type"
    )


def answer_requests(
    requests: DataFrame,
    versions: DataFrame,
    default_versions: DataFrame,
    cut_off: float = scoring.DECISION_THRESHOLD,
) -> DataFrame:
    """Return one scoring result per request, using the version selected by ``scoring.route_requests``.

    An artifact that fails to load affects only the requests routed to it.
    """
    columns = (
        "request_id",
        "model_id",
        "model_type",
        "outcome",
        "probability",
        "prediction",
    )
    versions = versions.withColumn(
        "artifact_uri", F.when(F.isnull("weights"), F.col("artifact_uri"))
    )
    routed_requests = scoring.route_requests(requests, versions, default_versions)
    if versions.filter("artifact_uri is not null").isEmpty():
        return deduplicate_by_key(
            scoring.score_routed(routed_requests, cut_off), *columns
        )

    # Write the requests once, partitioned by artifact, so each model reads only its own partition.
    requests_table = OutputFolder(requests.sparkSession).table(
        "queues", partition_by="queue"
    )
    requests_table.replace(routed_requests.withColumn("queue", F.md5("artifact_uri")))
    models_by_partition = {
        md5(uri.encode()).hexdigest(): model
        for uri, model in load_artifacts(requests_table.read()).items()
        if model
    }
    results = scoring.score_routed(
        requests_table.read(
            set(requests_table.partitions()).difference(models_by_partition)
        ),
        cut_off,
    )
    for partition, model in models_by_partition.items():
        scored_requests = model.score(
            requests_table.read([partition]), cut_off
        ).withColumn("outcome", F.lit("scored"))
        results = results.select(*columns).union(scored_requests.select(*columns))
    return deduplicate_by_key(results, *columns)


def export_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    file_formats: Sequence[str] = FILE_FORMATS,
) -> DataFrame:
    """Export binary predictions to ``predictions_FORMAT``, then read back and summarise each export.

    The summary is also written as JSON. Missing or invalid probabilities fall back to the predicted class.
    """
    output_folder = OutputFolder(spark, output)
    tables = [
        output_folder.table(f"predictions_{file_format}", file_format=file_format)
        for file_format in file_formats
    ]
    prediction_log = read_table(spark, data_dir, "prediction_log").filter(
        IS_BINARY_PREDICTION
    )
    probabilities = scoring.class_probabilities(
        F.coalesce(as_probability("probability"), "predicted")
    )
    predictions = checkpoint(
        deduplicate_by_key(
            prediction_log,
            "prediction_id",
            "model_id",
            ID_COLUMN,
            "scored_at",
            "predicted",
            *probabilities,
        )
    )
    exports = run_concurrently(
        spark, *(partial(table.replace, predictions) for table in tables)
    )
    exports_with_format = (
        export.withColumn("file_format", F.lit(file_format))
        for file_format, export in zip(file_formats, exports)
    )
    summary = (
        reduce(DataFrame.unionByName, exports_with_format)
        .groupBy("file_format", "model_id")
        .agg(
            F.count("*").alias("total_predictions"),
            F.sum("predicted").alias("predicted_churners"),
            F.avg("predicted").alias("churn_rate"),
            F.avg("probability_class_1").alias("mean_probability"),
            F.count_if(F.isnull(ID_COLUMN)).alias("without_customer"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )
    return output_folder.table("export_summary", file_format="json").replace(summary)
