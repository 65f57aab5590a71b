"""DataFrame transformations for raising, filtering, dispatching, resolving and counting alerts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.config import AlertRules
from modelwatch.functions.columns import map_lookup
from modelwatch.functions.times import (
    epoch_micros,
    epoch_seconds,
    timestamp_literal,
    span,
)
from modelwatch.operators.cleaning import deduplicate_by_key
from modelwatch.operators.ordering import top_rows
from modelwatch.operators.rate_limit import throttle_events
from modelwatch.runtime import records_to_dataframe
from modelwatch.schemas import ALERT_TYPES, SEVERITIES

ROUTING_COLUMNS = ("alert_type", "alert_source", "severity", "raised_at")
RESOLUTION_COLUMNS = ("resolved_at", "resolution_id", "resolved_by")
BATCH_MONITOR = "batch_monitor"
_BATCH_SUBJECT_SCHEMA = (
    "batch_id bigint, model_id string, metric string, severity string"
)
_DIMENSIONS_SQL = "stack(3, 'all', 'all', 'severity', severity, 'type', alert_type) as (dimension, member)"


def build_alerts(
    findings: DataFrame,
    *,
    alert_type: Column | str,
    severity: Column | str,
    source: Column | str,
    raised_at: Column,
    title: Column | str,
    message: Column,
    subject: Sequence[str],
) -> DataFrame:
    """Build one alert per finding in the alert log schema, with the finding serialized as JSON metadata.

    The id is a deterministic hash of the source and the ``subject`` columns, so a repeated finding gets
    the same alert id.
    """
    return findings.select(
        F.xxhash64(F.lit(source), *subject).alias("alert_id"),
        F.lit(alert_type).alias("alert_type"),
        F.lit(severity).alias("severity"),
        F.lit(source).alias("alert_source"),
        raised_at.alias("raised_at"),
        F.lit(title).alias("title"),
        message.alias("message"),
        F.to_json(F.struct(*findings.columns)).alias("metadata_json"),
    )


def rule_outcome(rules: AlertRules) -> Column:
    """Return the first failed rule (``low_severity``, ``outside_hours``, ``disabled_type``), or ``passed``."""
    meets_min_severity = F.col("severity").isin(
        *SEVERITIES[SEVERITIES.index(rules.min_severity) :]
    )
    in_hours = (
        F.hour("raised_at").between(*rules.business_hours)
        if rules.business_hours_only
        else F.lit(True)
    )
    return (
        F.when(~meets_min_severity, "low_severity")
        .when(~in_hours, "outside_hours")
        .when(F.col("alert_type").isin(*rules.disabled_types), "disabled_type")
        .otherwise("passed")
    )


def rate_limited(
    alerts: DataFrame, rules: AlertRules, ties: Sequence[str] = ()
) -> DataFrame:
    """Throttle deduplicated alerts by type and source, adding the suppressing sent alert as ``blocked_by``."""
    minutes = F.coalesce(
        map_lookup(rules.limit_minutes, "alert_type", "double"),
        F.lit(rules.default_limit_minutes),
    )
    return throttle_events(
        alerts,
        group=F.to_json(F.array("alert_type", "alert_source")),
        time=epoch_micros("raised_at"),
        wait=F.ceil(minutes * 60_000_000),
        event_id="alert_id",
        ties=ties,
    )


def dispatch_decisions(alerts: DataFrame, rules: AlertRules) -> DataFrame:
    """Assign each alert a readable ``alert_code`` and an ``outcome``: ``filtered``, ``rate_limited`` or ``sent``.

    Timestamp ties are broken by alert id. Batch monitor alerts use their subject instead, as their ids are hashes.
    """
    subject = F.when(
        F.col("alert_source") == BATCH_MONITOR,
        F.from_json("metadata_json", _BATCH_SUBJECT_SCHEMA),
    )
    alerts = deduplicate_by_key(
        alerts, "alert_id", *ROUTING_COLUMNS, subject.alias("subject")
    )
    passes_rules = rule_outcome(rules) == "passed"
    decisions = rate_limited(alerts.filter(passes_rules), rules, ties=["subject"])
    decisions = decisions.unionByName(
        alerts.filter(~passes_rules), allowMissingColumns=True
    )
    return decisions.withColumns(
        {
            "alert_code": F.concat_ws(
                "_", "alert_type", epoch_seconds("raised_at").cast("string")
            ),
            "outcome": F.when(~passes_rules, "filtered")
            .when(F.isnull("blocked_by"), "sent")
            .otherwise("rate_limited"),
        }
    )


def latest_resolutions(resolutions: DataFrame) -> DataFrame:
    """Return the latest resolution for each alert, breaking timestamp ties in favour of the last to arrive."""
    latest = resolutions.groupBy("alert_id").agg(
        F.max(F.struct(*RESOLUTION_COLUMNS)).alias("latest")
    )
    return latest.select("alert_id", "latest.*")


def with_resolution_time(alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Add ``resolved`` and the latest ``resolved_at`` to deduplicated alerts."""
    resolution_times = resolutions.groupBy("alert_id").agg(
        F.max("resolved_at").alias("resolved_at")
    )
    is_resolved = F.isnotnull("resolved_at").alias("resolved")
    return alerts.join(resolution_times, "alert_id", "left").select(
        *alerts.columns, is_resolved, "resolved_at"
    )


def resolve_as_of(alerts: DataFrame, as_of: datetime | None = None) -> Column:
    """Return ``as_of``, defaulting to the latest alert time, as a literal to allow predicate pushdown."""
    as_of = as_of or alerts.agg(F.max("raised_at")).first()[0]
    return timestamp_literal(as_of) if as_of else F.lit(None).cast("timestamp_ntz")


def raised_within(hours: float, as_of: Column) -> Column:
    return F.col("raised_at").between(as_of - span(hours=hours), as_of)


def count_by_dimension(alerts: DataFrame, as_of: Column) -> DataFrame:
    """Count total, active, resolved and recent alerts, overall and for every known severity and type."""
    conditions = {
        "total": F.lit(True),
        "active": ~F.col("resolved"),
        "resolved": F.col("resolved"),
        "last_24h": raised_within(24, as_of),
        "last_7d": raised_within(7 * 24, as_of),
    }
    counts = (
        alerts.groupBy("severity", "alert_type")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .selectExpr(_DIMENSIONS_SQL, *conditions)
    )
    members = {"all": ("all",), "severity": SEVERITIES, "type": ALERT_TYPES}
    known_members = records_to_dataframe(
        alerts.sparkSession,
        (
            {"dimension": dim, "member": name, "known": True}
            for dim, names in members.items()
            for name in names
        ),
        "dimension string, member string, known boolean",
    )
    return (
        counts.unionByName(known_members, allowMissingColumns=True)
        .groupBy("dimension", "member")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) as {name}") for name in conditions),
            F.max("known").alias("known"),
        )
        .filter("known")
        .drop("known")
    )


def latest_by_dimension(alerts: DataFrame, limit: int) -> DataFrame:
    """Return ``alert_count`` and ``latest_ids`` (newest first), overall and for each observed severity and type."""
    group_keys = ["dimension", "member"]
    stacked = alerts.selectExpr(_DIMENSIONS_SQL, "raised_at", "alert_id")
    newest_first = F.sort_array(
        F.collect_list(F.struct("raised_at", "alert_id")), asc=False
    )
    latest = top_rows(
        stacked, group_keys, [F.desc("raised_at"), F.desc("alert_id")], limit
    )
    return (
        stacked.groupBy(*group_keys)
        .agg(F.count("*").alias("alert_count"))
        .join(
            latest.groupBy(*group_keys).agg(
                newest_first["alert_id"].alias("latest_ids")
            ),
            group_keys,
        )
    )
