"""Jobs that monitor deployed models and report overall system status."""

from __future__ import annotations

import logging
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import AlertRules, DriftRules, PerformanceRules, PredictionRules
from modelwatch.functions.times import day_of, timestamp_literal, utc_now
from modelwatch.operators import alerts, evaluation, performance
from modelwatch.operators.cleaning import deduplicate_by_key
from modelwatch.operators.ordering import apply_by_group_size, repartition_by_group
from modelwatch.plans.alerts import dispatch
from modelwatch.plans.drift import batch_drift_reports, monitor_data_drift
from modelwatch.runtime import (
    checkpoint,
    run_concurrently,
    records_to_dataframe,
    materialize,
)
from modelwatch.schemas import CONTINUOUS_FEATURES, METRICS
from modelwatch.sources.inputs import read_customers, read_table
from modelwatch.sources.monitoring_store import MonitoringStore
from modelwatch.sources.workspace import read_merged_table
from modelwatch.storage.tables import OutputFolder

_DAILY_SNAPSHOT_ID_EXPR = "xxhash64(model_id, scored_on)"
_STATUS_SCHEMA = (
    "drifted_features int, drift_detected boolean, total_alerts bigint, active_alerts bigint, "
    "models_increasing bigint, models_decreasing bigint"
)

_log = logging.getLogger(__name__)


def monitor_model_performance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rules: PerformanceRules = PerformanceRules(),
    since: datetime | None = None,
) -> DataFrame:
    """Compute daily metrics for each model and flag values below their minimum threshold or recent baseline.

    Upserts one snapshot per model and day into the monitoring store, adds alerts without duplicates, and writes
    the metrics to ``performance_report`` as JSON. If ``since`` is set, the prediction log is read only from that
    day onwards, and stored snapshots from earlier days provide the baselines.
    """
    output_folder = OutputFolder(spark, output)
    store = MonitoringStore(output_folder)
    start_time = timestamp_literal(
        datetime.combine(since or datetime.min, datetime.min.time())
    )
    prediction_log = read_table(spark, data_dir, "prediction_log").filter(
        F.col("scored_at") >= start_time
    )
    snapshots = materialize(_build_daily_snapshots(prediction_log))
    stored_snapshots = store.metrics.read(None if since else ()).withColumn(
        "scored_on", day_of("logged_at")
    )
    historical_snapshots = stored_snapshots.filter(
        F.col("logged_at") < start_time
    ).filter(f"snapshot_id = {_DAILY_SNAPSHOT_ID_EXPR}")
    metric_checks = performance.flag_readings(
        performance.unpivot_metrics(snapshots.unionByName(historical_snapshots)),
        ["scored_on"],
        rules,
    )
    metric_checks = checkpoint(metric_checks.filter(F.col("logged_at") >= start_time))
    report = metric_checks.select(
        "model_id",
        "scored_on",
        "metric",
        "data_size",
        "reading",
        "breached",
        "baseline",
        "degraded",
    )
    run_concurrently(
        spark,
        lambda: store.metrics.upsert(snapshots.drop("scored_on"), ["snapshot_id"]),
        lambda: store.add_alerts(_build_degradation_alerts(metric_checks)),
        lambda: output_folder.table("performance_report", file_format="json").replace(
            report
        ),
    )
    return report


def _build_daily_snapshots(prediction_log: DataFrame) -> DataFrame:
    group_cols = ["model_id", "scored_on"]
    day = day_of("scored_at").alias("scored_on")
    predictions = evaluation.select_labelled_predictions(
        prediction_log, day, evaluation.probability_score()
    )
    outcomes = materialize(
        evaluation.count_outcomes(predictions, group_cols, "predicted", "score")
    )
    return evaluation.evaluate(outcomes, group_cols).selectExpr(
        f"{_DAILY_SNAPSHOT_ID_EXPR} as snapshot_id",
        *group_cols,
        "cast(scored_on as timestamp_ntz) as logged_at",
        *METRICS,
        "row_count as data_size",
    )


def _build_degradation_alerts(metric_checks: DataFrame) -> DataFrame:
    return alerts.build_alerts(
        performance.build_metric_alerts(metric_checks).withColumnRenamed(
            "alert_type", "cause"
        ),
        alert_type="MODEL_DEGRADATION",
        severity=F.col("severity"),
        source="performance_monitor",
        raised_at=F.col("logged_at"),
        title=F.format_string("Weak %s of %s", "metric", "model_id"),
        message=F.format_string(
            "%s: %s is %.4f against %.4f", "cause", "metric", "reading", "compared_with"
        ),
        subject=["model_id", "scored_on", "metric", "cause"],
    )


def monitor_and_dispatch_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    drift_rules: DriftRules = DriftRules(continuous=CONTINUOUS_FEATURES),
    performance_rules: PerformanceRules = PerformanceRules(),
    alert_rules: AlertRules = AlertRules(),
) -> DataFrame:
    """Check request batches for drift and scored batches for performance degradation, then dispatch the alerts.

    Upserts ``batch_drift_reports`` and ``batch_snapshots``, stores each alert once and dispatches the stored
    alerts to the outboxes. Also writes ``alert_statistics`` and ``batch_metric_trends``.
    """
    output_folder = OutputFolder(spark, output)
    store = MonitoringStore(output_folder)
    reports_table = output_folder.table("batch_drift_reports")
    snapshots_table = output_folder.table("batch_snapshots")
    requests, prediction_log = (
        read_table(spark, data_dir, name)
        for name in ("scoring_requests", "prediction_log")
    )
    customers = read_customers(spark, data_dir)
    run_concurrently(
        spark,
        lambda: reports_table.upsert(
            batch_drift_reports(customers, requests, drift_rules), ["batch_id"]
        ),
        lambda: snapshots_table.upsert(
            _build_batch_snapshots(prediction_log), ["model_id", "snapshot_id"]
        ),
    )
    metric_series = performance.unpivot_metrics(snapshots_table.read())
    metric_checks = performance.flag_readings(
        metric_series, performance.SNAPSHOT_ORDER, performance_rules
    )
    batch_alerts = _build_batch_alerts(reports_table.read(), metric_checks)
    # A batch's timestamp advances as rows are added, so check all time partitions for its existing alerts.
    store.add_alerts(
        materialize(batch_alerts.join(store.alerts.read(), "alert_id", "left_anti"))
    )

    stored_alerts = store.alerts.read()
    dispatch_results, *_ = run_concurrently(
        spark,
        lambda: dispatch(
            stored_alerts.select(batch_alerts.columns), output_folder, alert_rules
        ),
        lambda: output_folder.table("alert_statistics").replace(
            alerts.count_by_dimension(
                stored_alerts, alerts.resolve_as_of(stored_alerts)
            )
        ),
        lambda: output_folder.table("batch_metric_trends").replace(
            performance.compute_trends(metric_series, performance_rules.trend_readings)
        ),
    )
    return dispatch_results.filter("subject is not null").select(
        "alert_type", "subject.*", "raised_at", "outcome"
    )


def _build_batch_snapshots(prediction_log: DataFrame) -> DataFrame:
    """Build one metric snapshot per model and batch.

    ``snapshot_id`` is the batch ID and ``logged_at`` is the timestamp of the latest labelled prediction.
    """
    group_cols = ["model_id", "batch_id"]

    def compute_snapshots(df: DataFrame, bounded_groups: bool) -> DataFrame:
        df = repartition_by_group(df, group_cols) if bounded_groups else df
        predictions = evaluation.select_labelled_predictions(
            df, "batch_id", "scored_at", evaluation.probability_score()
        )
        # Each metric aggregates by its own keys, so pre-aggregating identical outcomes would only add a shuffle.
        outcomes = materialize(
            predictions.drop("prediction_id").selectExpr("*", "1L as row_count")
        )
        return (
            evaluation.evaluate(outcomes, group_cols, bounded_groups=bounded_groups)
            .join(
                outcomes.groupBy(group_cols).agg(F.max("scored_at").alias("logged_at")),
                group_cols,
            )
            .selectExpr(
                "batch_id as snapshot_id",
                "model_id",
                "logged_at",
                *METRICS,
                "row_count as data_size",
            )
        )

    return apply_by_group_size(prediction_log, group_cols, compute_snapshots)


def _build_batch_alerts(
    drift_reports: DataFrame, metric_checks: DataFrame
) -> DataFrame:
    drift_alerts = drift_reports.filter("severity != 'NONE'").selectExpr(
        "'DATA_DRIFT' as kind",
        "batch_id",
        "'*' as model_id",
        "'*' as metric",
        "'HIGH' as severity",
        "checked_at as found_at",
        "'Drifted features: ' || array_join(drifted_features, ', ') as finding",
    )
    degradation_alerts = performance.build_metric_alerts(metric_checks).selectExpr(
        "'MODEL_DEGRADATION' as kind",
        "snapshot_id as batch_id",
        "model_id",
        "metric",
        "severity",
        "logged_at as found_at",
        "format_string('%s of %s is %.4f against %.4f', metric, model_id, reading, compared_with) as finding",
    )
    return alerts.build_alerts(
        drift_alerts.unionByName(degradation_alerts),
        alert_type=F.col("kind"),
        severity=F.col("severity"),
        source=alerts.BATCH_MONITOR,
        raised_at=F.col("found_at"),
        title=F.format_string("%s in batch %d", "kind", "batch_id"),
        message=F.col("finding"),
        subject=["kind", "batch_id", "model_id", "metric", "severity"],
    )


def metric_trends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    window_size: int = PerformanceRules.trend_readings,
) -> DataFrame:
    """Compute each model's metric trends over its latest snapshots, including those stored in the output folder."""
    return performance.compute_trends(
        performance.unpivot_metrics(
            read_merged_table(spark, data_dir, output, "metric_snapshots")
        ),
        window_size,
    )


def prediction_batch_alerts(
    spark: SparkSession, data_dir: str, *, rules: PredictionRules = PredictionRules()
) -> DataFrame:
    """Summarise every logged batch, flagging unusual churn rates and low confidence."""
    prediction_log = read_table(spark, data_dir, "prediction_log").filter(
        performance.IS_BINARY_PREDICTION
    )
    predictions = deduplicate_by_key(
        prediction_log,
        "prediction_id",
        "model_id",
        "batch_id",
        "predicted",
        "probability",
    )
    return performance.summarize_batches(predictions, ["model_id", "batch_id"], rules)


def monitoring_cycle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    drift_rules: DriftRules = DriftRules(continuous=CONTINUOUS_FEATURES),
    performance_rules: PerformanceRules = PerformanceRules(),
    passes: int | None = 1,
    interval_minutes: float = 60,
) -> DataFrame:
    """Periodically check drift, count alerts and compute accuracy trends, then return the final status.

    Runs indefinitely if ``passes`` is ``None``. Each pass writes a new version of ``monitoring_status``. If the
    drift check fails, the error is recorded there as ``drift_error`` and the drift columns are null.
    """
    output_folder = OutputFolder(spark, output)
    completed_passes = 0
    while True:
        drift_and_alert_status, trend_status = run_concurrently(
            spark,
            lambda: _check_drift_status(data_dir, drift_rules, output_folder)
            | _get_alert_status(data_dir, output_folder),
            lambda: _get_trend_status(
                read_table(spark, data_dir, "metric_snapshots"), performance_rules
            ),
        )
        status = {"checked_at": utc_now(), **drift_and_alert_status, **trend_status}
        output_folder.document("monitoring_status").write(status)
        completed_passes += 1
        if passes is not None and completed_passes >= passes:
            return records_to_dataframe(spark, [status], _STATUS_SCHEMA)
        time.sleep(interval_minutes * 60)


def _check_drift_status(
    data_dir: str, rules: DriftRules, output_folder: OutputFolder
) -> dict:
    try:
        drift_results = monitor_data_drift(
            output_folder.spark, data_dir, output_folder.path, rules=rules
        ).collect()
    except Exception as error:
        _log.exception("the drift check failed")
        return {"drift_error": f"{type(error).__name__}: {error}"}
    return {
        "drifted_features": sum(result.drifted for result in drift_results),
        "drift_detected": drift_results[0].severity != "NONE",
    }


def _get_alert_status(data_dir: str, output_folder: OutputFolder) -> dict:
    alert_log = read_table(output_folder.spark, data_dir, "alert_log")
    stored_alerts = MonitoringStore(output_folder).alerts.read()
    alert_ids = (
        alert_log.select("alert_id").union(stored_alerts.select("alert_id")).distinct()
    )
    alerts_with_resolution = alerts.with_resolution_time(
        alert_ids, read_table(output_folder.spark, data_dir, "alert_resolutions")
    )
    return (
        alerts_with_resolution.selectExpr(
            "count(*) as total_alerts", "count_if(not resolved) as active_alerts"
        )
        .first()
        .asDict()
    )


def _get_trend_status(snapshots: DataFrame, rules: PerformanceRules) -> dict:
    trends = performance.compute_trends(
        performance.unpivot_metrics(snapshots, ["accuracy"]), rules.trend_readings
    )
    count_exprs = (
        f"count_if(trend = '{trend}') as models_{trend}"
        for trend in ("increasing", "decreasing")
    )
    return trends.selectExpr(*count_exprs).first().asDict()
