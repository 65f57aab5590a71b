"""Streaming jobs that ingest, deduplicate and rate-limit alerts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import AlertRules, StreamSettings
from modelwatch.functions.times import from_epoch_micros
from modelwatch.operators.alerts import ROUTING_COLUMNS, rate_limited, rule_outcome
from modelwatch.operators.ordering import top_rows
from modelwatch.sources.inputs import stream_table
from modelwatch.storage.tables import OutputFolder
from modelwatch.streaming.runner import get_min_event_time, run_stream


def stream_alert_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Write each alert to ``landed_alerts`` exactly once, even with late or duplicate deliveries."""
    out = OutputFolder(spark, output)
    stream_df = stream_table(spark, data_dir, "alert_log", pace)
    landed_table = out.timed_table("landed_alerts", "raised_at").create(
        stream_df.schema.toDDL()
    )
    run_stream(
        stream_df,
        lambda batch_df: landed_table.insert_new(batch_df, ["alert_id"]),
        [landed_table],
        out / "landing_progress",
        pace,
    )
    return landed_table.read()


def stream_alert_throttle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rules: AlertRules = AlertRules(),
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Write alerts that pass the rules and rate limit, applied in event-time order, to ``sent_alerts``.

    A late alert can change which later alerts are suppressed, so results are recomputed from its event time onward.
    """
    out = OutputFolder(spark, output)
    alert_log_df = stream_table(spark, data_dir, "alert_log", pace)
    stream_df = alert_log_df.filter(rule_outcome(rules) == "passed").select(
        "alert_id", *ROUTING_COLUMNS
    )
    candidates_table = out.timed_table("candidate_alerts", "raised_at").create(
        stream_df.schema.toDDL()
    )
    sent_table = out.timed_table("sent_alerts", "raised_at").create(
        stream_df.schema.toDDL()
    )
    max_cooldown_micros = math.ceil(
        max([rules.default_limit_minutes, *rules.limit_minutes.values()]) * 60_000_000
    )

    def process_batch(batch_df: DataFrame) -> None:
        if (start_micros := get_min_event_time(batch_df, "raised_at")) is None:
            return
        candidates_table.insert_new(batch_df, ["alert_id"])
        is_affected = F.col("raised_at") >= from_epoch_micros(F.lit(start_micros))
        # Seed each group with its last alert sent before the affected range, so that its cooldown carries over.
        prior_df = sent_table.read_around(
            sent_table.reach_from(start_micros - max_cooldown_micros)
        ).filter(~is_affected)
        last_sent_df = top_rows(
            prior_df, ["alert_type", "alert_source"], [F.desc("raised_at")], 1
        )
        timeline_df = (
            candidates_table.read_around(candidates_table.reach_from(start_micros))
            .filter(is_affected)
            .unionByName(last_sent_df)
        )
        sent_table.replace_from(
            start_micros,
            rate_limited(timeline_df, rules).filter(
                is_affected & F.isnull("blocked_by")
            ),
        )

    run_stream(
        stream_df,
        process_batch,
        [candidates_table, sent_table],
        out / "throttle_progress",
        pace,
    )
    return sent_table.read()
