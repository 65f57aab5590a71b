"""Monitoring of metric time series and predictions for models in production."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.config import PerformanceRules, PredictionRules
from modelwatch.functions.columns import holds, map_lookup, make_struct
from modelwatch.functions.numbers import as_probability, finite, settled
from modelwatch.operators.ordering import add_rolling_aggregates, top_rows
from modelwatch.schemas import METRICS

SERIES_KEYS = ("model_id", "metric")
SNAPSHOT_ORDER = ("logged_at", "snapshot_id")
IS_BINARY_PREDICTION = "predicted in (0, 1) and class_scores is null"


def unpivot_metrics(
    snapshots: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot to one row per snapshot and ``metric``, keeping only finite ``reading`` values."""
    id_cols = [name for name in snapshots.columns if name not in METRICS]
    return snapshots.unpivot(id_cols, list(metrics), "metric", "reading").filter(
        finite("reading").isNotNull()
    )


def get_latest_readings(
    readings: DataFrame, num_readings: int, by: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    return top_rows(
        readings, by, [F.desc(name) for name in SNAPSHOT_ORDER], num_readings
    )


def flag_readings(
    readings: DataFrame, order: Sequence[str], rules: PerformanceRules
) -> DataFrame:
    """Flag readings below their ``floor`` (``breached``) or too far below their rolling ``baseline`` (``degraded``)."""
    baseline_df = add_rolling_aggregates(
        readings,
        SERIES_KEYS,
        order,
        rules.baseline_readings,
        {"baseline": F.avg("reading")},
    )
    floor = map_lookup(rules.floors.checked(), "metric", "double")
    relative_drop = F.expr("try_divide(baseline - reading, baseline)")
    return baseline_df.withColumns(
        {
            "floor": floor,
            "breached": holds(settled("reading") < floor),
            "degraded": holds(
                (settled("baseline") > 0)
                & (settled(relative_drop) > rules.max_relative_drop)
            ),
        }
    )


def build_metric_alerts(flagged_df: DataFrame) -> DataFrame:
    """Build one alert per breach and per degradation, with ``alert_type``, ``severity`` and ``compared_with``."""
    candidate_alerts = F.array(
        make_struct(
            alert_type="THRESHOLD_BREACH",
            severity="HIGH",
            compared_with=F.col("floor"),
            due=F.col("breached"),
        ),
        make_struct(
            alert_type="PERFORMANCE_DEGRADATION",
            severity="MEDIUM",
            compared_with=F.col("baseline"),
            due=F.col("degraded"),
        ),
    )
    return (
        flagged_df.select("*", F.inline(candidate_alerts))
        .filter("due")
        .drop("due", "floor", "breached", "baseline", "degraded")
    )


def compute_trends(readings: DataFrame, num_readings: int) -> DataFrame:
    """Return the latest ``num_readings`` readings per model and metric, oldest first, with their trend direction."""
    sorted_readings = F.sort_array(F.collect_list(F.struct(*SNAPSHOT_ORDER, "reading")))
    return (
        get_latest_readings(readings, num_readings)
        .groupBy(*SERIES_KEYS)
        .agg(sorted_readings.alias("recent"))
        .selectExpr(
            *SERIES_KEYS,
            "recent.reading as readings",
            "recent[0].logged_at as first_at",
            "element_at(recent, -1).logged_at as last_at",
            "if(size(recent) > 1, element_at(recent, -1).reading - recent[0].reading, null) as delta",
        )
        .withColumn(
            "trend",
            F.expr(
                "if(delta is null, 'insufficient', if(delta > 0, 'increasing', 'decreasing'))"
            ),
        )
    )


def _churn_rate_deviation(rules: PredictionRules) -> Column:
    return settled(F.abs(F.avg("predicted") - rules.expected_churn_rate))


def summarize_batches(
    predictions: DataFrame,
    by: Sequence[str],
    rules: PredictionRules,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each batch's size, predicted churn rate, alert level and share of low-confidence predictions."""
    rate_deviation = _churn_rate_deviation(rules)
    alert_level = F.when(rate_deviation >= rules.critical_rate_gap, "critical").when(
        rate_deviation > rules.warning_rate_gap, "warning"
    )
    low_confidence_share = F.avg(
        (as_probability("probability") < rules.confident_from).cast("int")
    )
    return predictions.groupBy(*by).agg(
        F.count("*").alias("total_predictions"),
        F.sum("predicted").alias("predicted_churners"),
        F.avg("predicted").alias("churn_rate"),
        alert_level.otherwise("none").alias("rate_alert"),
        low_confidence_share.alias("low_confidence_share"),
        holds(settled(low_confidence_share) > rules.max_unconfident_share).alias(
            "low_confidence"
        ),
        *extra_aggs,
    )


def summarize_service(
    predictions: DataFrame, by: Sequence[str], rules: PredictionRules
) -> DataFrame:
    """Compute churn rate, accuracy on labeled rows and slow response count per group, with rate and accuracy flags."""
    accuracy = F.expr("avg(int(predicted = actual))")
    return predictions.groupBy(*by).agg(
        F.count("*").alias("predictions"),
        F.avg("predicted").alias("churn_rate"),
        accuracy.alias("accuracy"),
        F.count_if(F.col("latency_ms") > rules.max_latency_ms).alias("slow_answers"),
        (_churn_rate_deviation(rules) > rules.warning_rate_gap).alias("rate_anomaly"),
        holds(settled(accuracy) < rules.min_accuracy).alias("accuracy_drop"),
    )
