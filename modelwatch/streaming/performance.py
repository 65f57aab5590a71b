"""Streaming jobs that monitor served predictions and metric snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from modelwatch.config import PerformanceRules, PredictionRules, StreamSettings
from modelwatch.functions.times import epoch_micros, from_epoch_micros, window_start
from modelwatch.operators import performance
from modelwatch.runtime import run_concurrently, records_to_dataframe
from modelwatch.sources.inputs import stream_table
from modelwatch.storage.tables import OutputFolder
from modelwatch.streaming.runner import (
    get_min_event_time,
    run_stream,
    read_affected_windows,
)

_WINDOW_KEY = ("model_id", "window_start")
_WINDOW_SCHEMA = (
    "model_id string, window_start timestamp_ntz, predictions bigint, churn_rate double, accuracy double, "
    "slow_answers bigint, rate_anomaly boolean, accuracy_drop boolean"
)
_DROPPED_ROWS_SCHEMA = "batch_id bigint, input_rows bigint, dropped_rows bigint"
_READING_SCHEMA = "snapshot_id bigint, model_id string, logged_at timestamp_ntz, metric string, reading double"
_ALERT_SCHEMA = (
    "snapshot_id bigint, metric string, alert_type string, model_id string, severity string, reading double, "
    "compared_with double, logged_at timestamp_ntz"
)


def stream_prediction_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    minutes: int = 30,
    rules: PredictionRules = PredictionRules(),
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert churn rate, accuracy and slow response count per model and time window into ``prediction_windows``."""
    out = OutputFolder(spark, output)
    stream_df = (
        stream_table(spark, data_dir, "prediction_log", pace)
        .filter(performance.IS_BINARY_PREDICTION)
        .withColumn("window_start", window_start("scored_at", minutes))
        .select(
            "prediction_id",
            "model_id",
            "window_start",
            "predicted",
            "actual",
            "latency_ms",
        )
    )
    seen_table = out.timed_table("seen_predictions", "window_start").create(
        stream_df.schema.toDDL()
    )
    windows_table = out.timed_table("prediction_windows", "window_start").create(
        _WINDOW_SCHEMA
    )

    def process_batch(batch_df: DataFrame) -> None:
        seen_table.insert_new(batch_df, ["prediction_id"])
        windows_table.upsert(
            performance.summarize_service(
                read_affected_windows(seen_table, batch_df), _WINDOW_KEY, rules
            ),
            _WINDOW_KEY,
        )

    run_stream(
        stream_df,
        process_batch,
        [seen_table, windows_table],
        out / "window_progress",
        pace,
    )
    return windows_table.read()


def stream_timely_prediction_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    minutes: int = 30,
    max_lateness: str = "7 days",
    rules: PredictionRules = PredictionRules(),
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert the ``stream_prediction_windows`` metrics into ``timely_windows``, with a ``max_lateness`` watermark.

    The watermark lets Spark's state store hold the IDs and open windows, so each micro-batch processes only
    its own rows, which suits short trigger intervals. Rows behind the watermark are dropped, and
    ``late_predictions`` records the number dropped per micro-batch.
    """
    out = OutputFolder(spark, output)
    predictions_df = (
        stream_table(spark, data_dir, "prediction_log", pace)
        .filter(performance.IS_BINARY_PREDICTION)
        .withColumn("instant", F.timestamp_micros(epoch_micros("scored_at")))
        .select(
            "prediction_id", "model_id", "instant", "predicted", "actual", "latency_ms"
        )
        .withWatermark("instant", max_lateness)
        .dropDuplicatesWithinWatermark(["prediction_id"])
        .withColumn("window", F.window("instant", f"{minutes} minutes"))
    )
    updates_df = (
        performance.summarize_service(predictions_df, ["model_id", "window"], rules)
        .withColumn("window_start", from_epoch_micros(F.unix_micros("window.start")))
        .drop("window")
    )
    windows_table = out.timed_table("timely_windows", "window_start").create(
        _WINDOW_SCHEMA
    )
    dropped_counts_table = out.table("late_predictions").create(_DROPPED_ROWS_SCHEMA)

    def process_batch(batch_df: DataFrame) -> None:
        windows_table.upsert(batch_df, _WINDOW_KEY)

    def record_dropped_count(progress: StreamingQueryProgress) -> None:
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        record = {
            "batch_id": progress.batchId,
            "input_rows": progress.numInputRows,
            "dropped_rows": dropped_count,
        }
        dropped_counts_table.insert_new(
            records_to_dataframe(spark, [record], _DROPPED_ROWS_SCHEMA), ["batch_id"]
        )

    run_stream(
        updates_df,
        process_batch,
        [windows_table],
        out / "timely_progress",
        pace,
        record_dropped_count,
    )
    return windows_table.read()


def stream_metric_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rules: PerformanceRules = PerformanceRules(),
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Write readings that fall below their minimum threshold or degrade from their baseline to ``metric_alerts``.

    A late snapshot changes the baseline of later ones, so alerts are recomputed from its event time onward. Each
    partition's latest readings are stored separately, so only a late snapshot requires rescanning its partition.
    """
    out = OutputFolder(spark, output)
    stream_df = stream_table(spark, data_dir, "metric_snapshots", pace).drop(
        "data_size"
    )
    history_table = out.timed_table("seen_snapshots", "logged_at").create(
        stream_df.schema.toDDL()
    )
    latest_table = out.timed_table("closing_readings", "logged_at").create(
        _READING_SCHEMA
    )
    alerts_table = out.timed_table("metric_alerts", "logged_at").create(_ALERT_SCHEMA)
    baseline_size = rules.baseline_readings

    def process_batch(batch_df: DataFrame) -> None:
        if (start_micros := get_min_event_time(batch_df, "logged_at")) is None:
            return
        history_table.insert_new(batch_df, ["snapshot_id"])
        is_affected = F.col("logged_at") >= from_epoch_micros(F.lit(start_micros))
        partitions = sorted(history_table.reach_of(batch_df))
        prior_df = latest_table.read().filter(~is_affected)
        if not latest_table.read(partitions[:1]).filter(is_affected).isEmpty():
            prior_df = prior_df.unionByName(
                performance.unpivot_metrics(
                    history_table.read(partitions[:1]).filter(~is_affected)
                )
            ).distinct()
        readings_df = performance.unpivot_metrics(
            history_table.read_around(history_table.reach_from(start_micros)).filter(
                is_affected
            )
        )
        flagged_df = performance.flag_readings(
            readings_df.unionByName(
                performance.get_latest_readings(prior_df, baseline_size)
            ),
            performance.SNAPSHOT_ORDER,
            rules,
        )
        candidates_df = (
            latest_table.read(partitions)
            .unionByName(performance.unpivot_metrics(batch_df))
            .distinct()
        )
        latest_per_partition_df = performance.get_latest_readings(
            candidates_df.withColumn("period", latest_table.partition_name()),
            baseline_size,
            [*performance.SERIES_KEYS, "period"],
        )
        run_concurrently(
            spark,
            lambda: alerts_table.replace_from(
                start_micros,
                performance.build_metric_alerts(flagged_df.filter(is_affected)),
            ),
            lambda: latest_table.replace(latest_per_partition_df, partitions),
        )

    run_stream(
        stream_df,
        process_batch,
        [history_table, latest_table, alerts_table],
        out / "metric_progress",
        pace,
    )
    return alerts_table.read().drop("logged_at")
