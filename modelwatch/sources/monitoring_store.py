"""Tables shared by the monitoring jobs: alerts, metric history and drift reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwatch.functions.times import timestamp_literal
from modelwatch.operators.alerts import RESOLUTION_COLUMNS, latest_resolutions
from modelwatch.schemas import TABLE_SCHEMAS
from modelwatch.storage.tables import OutputFolder

ALERTS_SCHEMA = f"{TABLE_SCHEMAS['alert_log']}, resolved boolean, resolved_at timestamp_ntz, resolution_id bigint, resolved_by string"
DRIFT_REPORTS_SCHEMA = (
    "checked_at timestamp_ntz, batch_id bigint, drifted_features array<string>, drift_share double, severity string, "
    "feature_count int, reference_rows bigint, current_rows bigint"
)
_REPORT_KEY = ("checked_at", "batch_id")


class MonitoringStore:
    """Monitoring store under ``monitoring`` in an output folder. Missing tables are created on initialization."""

    def __init__(self, output: OutputFolder):
        folder = output / "monitoring"
        self.alerts = folder.timed_table("alerts", "raised_at").create(ALERTS_SCHEMA)
        self.metrics = folder.timed_table("performance_metrics", "logged_at").create(
            TABLE_SCHEMAS["metric_snapshots"]
        )
        self.drift_reports = folder.table("drift_reports").create(DRIFT_REPORTS_SCHEMA)

    def add_alerts(self, alerts_df: DataFrame) -> None:
        """Insert alerts with new IDs as unresolved, skipping any raised before the retention cutoff."""
        if cutoff := self.alerts.note().get("expired_before"):
            alerts_df = alerts_df.filter(
                F.col("raised_at") >= timestamp_literal(datetime.fromisoformat(cutoff))
            )
        unresolved_df = alerts_df.selectExpr(
            "*",
            "false as resolved",
            "cast(null as timestamp_ntz) as resolved_at",
            "bigint(null) as resolution_id",
            "string(null) as resolved_by",
        )
        self.alerts.insert_new(unresolved_df, ["alert_id"])

    def expire_alerts(self, cutoff: datetime) -> None:
        """Delete alerts raised before ``cutoff`` and persist the cutoff so they are not reinserted."""
        latest_cutoff = max(
            cutoff.isoformat(), self.alerts.note().get("expired_before", "")
        )
        self.alerts.delete(
            F.col("raised_at") < timestamp_literal(cutoff),
            note={"expired_before": latest_cutoff},
        )

    def resolve_alerts(self, resolutions_df: DataFrame) -> None:
        """Update each stored alert with its latest resolution, regardless of arrival order or batching."""
        latest_df = latest_resolutions(resolutions_df).select(
            "alert_id", F.struct(*RESOLUTION_COLUMNS).alias("request")
        )
        updates_df = (
            self.alerts.read()
            .join(latest_df, "alert_id")
            .filter(
                ~F.col("resolved") | (F.col("request") > F.struct(*RESOLUTION_COLUMNS))
            )
            .withColumns(
                {
                    "resolved": F.lit(True),
                    **{name: F.col("request")[name] for name in RESOLUTION_COLUMNS},
                }
            )
        )
        self.alerts.upsert(updates_df.drop("request"), ["alert_id"])

    def add_drift_reports(self, reports_df: DataFrame, max_reports: int) -> None:
        """Upsert reports on (``checked_at``, ``batch_id``) and retain only the latest ``max_reports``."""
        new_df = _get_latest_reports(reports_df, max_reports)
        join_key = F.struct(*_REPORT_KEY)
        unmatched_df = self.drift_reports.read().join(
            new_df.select(join_key.alias("added")),
            join_key == F.col("added"),
            "left_anti",
        )
        self.drift_reports.replace(
            _get_latest_reports(unmatched_df.unionByName(new_df), max_reports)
        )

    def latest_drift_reports(self, limit: int = 10) -> DataFrame:
        return _get_latest_reports(self.drift_reports.read(), limit)

    def clear_drift_reports(self) -> None:
        self.drift_reports.delete(F.lit(True))


def _get_latest_reports(reports_df: DataFrame, limit: int) -> DataFrame:
    return reports_df.orderBy(*map(F.desc, _REPORT_KEY)).limit(limit)
