"""Alert lifecycle jobs: filtering, dispatch, storage, resolution, reporting and expiry.

Jobs that need a reference time use ``as_of``, which defaults to the timestamp of the latest alert. When an
output folder is given, the jobs also include the alerts that monitors have raised and resolved there.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import AlertRules
from modelwatch.functions.columns import matching
from modelwatch.functions.times import day_of
from modelwatch.operators import alerts
from modelwatch.operators.cleaning import deduplicate_by_key
from modelwatch.operators.joins import join_lookup
from modelwatch.runtime import run_concurrently, materialize
from modelwatch.sources.inputs import read_table
from modelwatch.sources.monitoring_store import MonitoringStore
from modelwatch.sources.workspace import read_merged_table
from modelwatch.storage.tables import OutputFolder

BUSINESS_HOURS_RULES = AlertRules(
    business_hours_only=True, disabled_types=("INFRASTRUCTURE",)
)


def filter_alerts_by_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rules: AlertRules = BUSINESS_HOURS_RULES,
) -> DataFrame:
    """Report which rule (severity, business hours or alert type) filters out each alert, if any."""
    alert_log = read_merged_table(spark, data_dir, output, "alert_log")
    return deduplicate_by_key(
        alert_log, "alert_id", alerts.rule_outcome(rules).alias("outcome")
    )


def dispatch_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rules: AlertRules = AlertRules(),
) -> DataFrame:
    """Determine whether each alert is sent, filtered or rate-limited.

    Writes ``dispatch_log`` and queues each sent alert once in the ``outbox`` of every enabled channel.
    Delivery is handled by the outbox consumers.
    """
    decisions = dispatch(
        read_merged_table(spark, data_dir, output, "alert_log"),
        OutputFolder(spark, output),
        rules,
    )
    return decisions.select("alert_id", "alert_code", "outcome", "blocked_by")


def dispatch(
    alert_log: DataFrame, output_folder: OutputFolder, rules: AlertRules
) -> DataFrame:
    """Apply the dispatch rules, queue the alerts to send, and upsert the decisions into ``dispatch_log``.

    A late-arriving alert can displace one that was already sent. The log then shows the displaced alert as
    rate-limited but ``queued``.
    """
    decisions = materialize(alerts.dispatch_decisions(alert_log, rules))
    sent_codes = decisions.filter("outcome = 'sent'").select("alert_id", "alert_code")
    sent_alerts = join_lookup(alert_log, sent_codes, "alert_id", "inner").select(
        *alert_log.columns, "alert_code"
    )
    outboxes = [
        (output_folder / "outbox").timed_table(channel, "raised_at")
        for channel, enabled in rules.channels.items()
        if enabled
    ]
    run_concurrently(
        output_folder.spark,
        *(partial(outbox.insert_new, sent_alerts, ["alert_id"]) for outbox in outboxes),
    )

    empty_ids = sent_codes.select("alert_id").limit(0)
    queued_ids = reduce(
        DataFrame.union,
        (outbox.read().select("alert_id") for outbox in outboxes),
        empty_ids,
    )
    log_entries = decisions.join(
        queued_ids.distinct().withColumn("queued", F.lit(True)), "alert_id", "left"
    )
    output_folder.table("dispatch_log").upsert(
        log_entries.fillna(False, "queued"), ["alert_id"]
    )
    return decisions


def load_monitoring_store(
    spark: SparkSession, data_dir: str, output: str | None = None, *, num_loads: int = 2
) -> DataFrame:
    """Initialise the monitoring store, load alerts and metric history, and return daily row counts.

    Only new keys are inserted. By default the load runs twice: the second pass picks up rows that arrived
    during the first and leaves existing rows unchanged.
    """
    output_folder = OutputFolder(spark, output)
    for _ in range(num_loads):
        store = MonitoringStore(output_folder)
        run_concurrently(
            spark,
            partial(store.add_alerts, read_table(spark, data_dir, "alert_log")),
            partial(
                store.metrics.insert_new,
                read_table(spark, data_dir, "metric_snapshots"),
                ["snapshot_id"],
            ),
        )
    alert_keys = store.alerts.read().selectExpr(
        "'alerts' as store_table", "raised_at as time", "alert_id as id"
    )
    return (
        alert_keys.union(
            store.metrics.read().selectExpr(
                "'performance_metrics'", "logged_at", "snapshot_id"
            )
        )
        .groupBy("store_table", day_of("time").alias("stored_on"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )


def merge_alert_resolutions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge resolution requests into the stored alerts; write those with unknown IDs to ``unmatched_resolutions``."""
    output_folder = OutputFolder(spark, output)
    store = MonitoringStore(output_folder)
    store.add_alerts(read_table(spark, data_dir, "alert_log"))
    resolutions = read_table(spark, data_dir, "alert_resolutions")
    unknown_ids = (
        resolutions.select("alert_id")
        .distinct()
        .join(store.alerts.read(), "alert_id", "left_anti")
    )
    unmatched = join_lookup(resolutions, unknown_ids, "alert_id", "left_semi")
    run_concurrently(
        spark,
        lambda: store.resolve_alerts(resolutions),
        lambda: output_folder.table("unmatched_resolutions").replace(unmatched),
    )
    return store.alerts.read().select(
        "alert_id",
        "alert_type",
        "severity",
        "raised_at",
        "resolved",
        "resolved_at",
        "resolved_by",
    )


def expire_old_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    retention_days: float = 30,
    as_of: datetime | None = None,
) -> DataFrame:
    """Delete stored alerts older than ``retention_days`` and return daily counts of kept and removed alerts.

    New alerts from the log are stored first. Later loads do not reinsert expired alerts.
    """
    store = MonitoringStore(OutputFolder(spark, output))
    alert_log = read_table(spark, data_dir, "alert_log")
    store.add_alerts(alert_log)
    alerts_before_expiry = store.alerts.read()
    if reference_time := as_of or alert_log.agg(F.max("raised_at")).first()[0]:
        store.expire_alerts(reference_time - timedelta(days=retention_days))
    return (
        alerts_before_expiry.selectExpr("raised_at", "1 as before", "0 as after")
        .union(store.alerts.read().selectExpr("raised_at", "0", "1"))
        .union(alert_log.selectExpr("raised_at", "0", "0"))
        .groupBy(day_of("raised_at").alias("raised_on"))
        .agg(F.expr("sum(after) as kept"), F.expr("sum(before - after) as removed"))
    )


def export_alerts_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every alert with its resolution status to ``alerts_export`` as JSON, then read the export back."""
    alert_log, resolutions = (
        read_merged_table(spark, data_dir, output, name)
        for name in ("alert_log", "alert_resolutions")
    )
    string_columns = (
        "alert_type",
        "severity",
        "alert_source",
        "title",
        "message",
        "metadata_json",
    )
    export_table = OutputFolder(spark, output).table(
        "alerts_export", file_format="json"
    )
    export_table.replace(
        alerts.with_resolution_time(
            deduplicate_by_key(alert_log, "alert_id", *string_columns, "raised_at"),
            resolutions,
        )
    )
    string_fields_ddl = ", ".join(
        f"{name} string" for name in (*string_columns, "raised_at")
    )
    return export_table.read(
        schema=f"alert_id bigint, {string_fields_ddl}, resolved boolean, resolved_at string"
    )


def list_open_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    severities: Sequence[str] | None = ("HIGH", "CRITICAL"),
    types: Sequence[str] | None = None,
    hours: float | None = 168,
    resolved: bool | None = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """List alerts, by default the last week's unresolved HIGH and CRITICAL ones. ``None`` disables a filter."""
    alert_log = read_merged_table(spark, data_dir, output, "alert_log")
    filtered = alert_log.filter(matching(severity=severities, alert_type=types))
    if hours is not None:
        filtered = filtered.filter(
            alerts.raised_within(hours, alerts.resolve_as_of(alert_log, as_of))
        )
    deduplicated = deduplicate_by_key(
        filtered,
        "alert_id",
        "alert_type",
        "severity",
        "alert_source",
        "raised_at",
        "title",
    )
    if resolved is None:
        return deduplicated
    resolved_ids = (
        read_merged_table(spark, data_dir, output, "alert_resolutions")
        .select("alert_id")
        .distinct()
    )
    return deduplicated.join(
        resolved_ids, "alert_id", "left_semi" if resolved else "left_anti"
    )


def alert_statistics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Count total, active, resolved and recent alerts overall, by severity and by type, including zero counts."""
    alert_log, resolutions = (
        read_merged_table(spark, data_dir, output, name)
        for name in ("alert_log", "alert_resolutions")
    )
    deduplicated = deduplicate_by_key(
        alert_log, "alert_id", "alert_type", "severity", "raised_at"
    )
    return alerts.count_by_dimension(
        alerts.with_resolution_time(deduplicated, resolutions),
        alerts.resolve_as_of(alert_log, as_of),
    )


def recent_alert_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    hours: float = 24,
    num_latest: int = 10,
    as_of: datetime | None = None,
) -> DataFrame:
    """Count alerts from the last ``hours`` by severity and type, and list the latest alert IDs in each group."""
    alert_log = read_merged_table(spark, data_dir, output, "alert_log")
    recent_alerts = alert_log.filter(
        alerts.raised_within(hours, alerts.resolve_as_of(alert_log, as_of))
    )
    return alerts.latest_by_dimension(
        deduplicate_by_key(
            recent_alerts, "alert_id", "alert_type", "severity", "raised_at"
        ),
        num_latest,
    )
