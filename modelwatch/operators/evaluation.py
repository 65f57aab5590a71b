"""Classification metrics for any number of groups at once.

Predictions are pre-aggregated into counts by actual and predicted class, or by score. All metrics derive
from those counts, so the cost of a high-traffic model depends on its distinct values, not its row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.config import MetricThresholds
from modelwatch.functions.columns import holds, matching_names
from modelwatch.functions.numbers import (
    COMPARISON_DECIMALS,
    as_probability,
    finite,
    ratio_or_zero,
    settled,
)
from modelwatch.operators.cleaning import deduplicate_by_key
from modelwatch.operators.ordering import add_running_aggregates
from modelwatch.operators.statistics import sketch_two_samples

CLASS_METRICS = ("precision_score", "recall_score", "f1_score")


def select_labelled_predictions(
    predictions_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return deduplicated predictions that have both a ``predicted`` and an ``actual`` class."""
    labelled_df = predictions_df.filter("actual is not null and predicted is not null")
    return deduplicate_by_key(
        labelled_df, "prediction_id", "model_id", "actual", "predicted", *columns
    )


def select_scored_predictions(
    predictions_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return deduplicated predictions with a 0/1 label and a valid probability, aliased as ``score``."""
    valid_df = predictions_df.filter("actual in (0, 1) and probability between 0 and 1")
    return deduplicate_by_key(
        valid_df,
        "prediction_id",
        "model_id",
        "actual",
        F.col("probability").alias("score"),
        *columns,
    )


def count_outcomes(
    df: DataFrame, by: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return ``row_count`` by group, ``actual`` class and ``columns`` (``predicted``, ``score`` or both)."""
    return df.groupBy(*by, "actual", *columns).agg(F.count("*").alias("row_count"))


def probability_score() -> Column:
    """Return a prediction's probability as ``score``, or null if it is invalid."""
    return as_probability("probability").alias("score")


def confusion_matrix_cells(outcomes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's dense confusion matrix, with 0 for class pairs that never occurred."""
    cells_df = outcomes_df.groupBy(
        *by, F.array("actual", "predicted").alias("cell")
    ).agg(F.sum("row_count").alias("rows"))
    return (
        cells_df.groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "rows"))).alias("matrix")
        )
        .withColumn("classes", F.array_distinct(F.flatten(F.map_keys("matrix"))))
        .withColumn("actual", F.explode("classes"))
        .withColumn("predicted", F.explode("classes"))
        .selectExpr(
            *by,
            "actual",
            "predicted",
            "coalesce(matrix[array(actual, predicted)], 0) as row_count",
        )
    )


def per_class_metrics(outcomes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 (0 if undefined) per group and ``class``.

    Also returns the actual (``support``), predicted (``chosen``) and true positive (``correct``) counts.
    """
    stacked_counts = F.expr(
        "stack(2, actual, row_count, 0L, if(actual = predicted, row_count, 0L), predicted, 0L, row_count, 0L)"
    )
    count_cols = ("support", "chosen", "correct")
    return (
        outcomes_df.select(*by, stacked_counts.alias("class", *count_cols))
        .groupBy(*by, "class")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumns(
            {
                "precision_score": ratio_or_zero("correct", "chosen"),
                "recall_score": ratio_or_zero("correct", "support"),
                "f1_score": F.expr("2 * correct / (support + chosen)"),
            }
        )
    )


def weighted_metrics(
    outcomes_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``row_count``, accuracy and support-weighted class metrics per group.

    ``extra_aggs`` are additional aggregates over the output of ``per_class_metrics``.
    """
    return (
        per_class_metrics(outcomes_df, by)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(support), 0) as row_count"),
            F.expr("sum(correct) / sum(support) as accuracy"),
            *(
                F.expr(f"sum({name} * support) / sum(support) as {name}")
                for name in CLASS_METRICS
            ),
            *extra_aggs,
        )
    )


def compute_classification_report(
    outcomes_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return one ``entry`` per class, followed by ``accuracy``, ``macro avg`` and ``weighted avg``."""
    per_class_df = per_class_metrics(outcomes_df, by).selectExpr(
        *by, "string(class) as entry", *CLASS_METRICS, "support"
    )
    stacked_summaries = F.expr(
        "stack(3, 'accuracy', accuracy, accuracy, accuracy, "
        "'macro avg', macro_precision_score, macro_recall_score, macro_f1_score, "
        "'weighted avg', precision_score, recall_score, f1_score)"
    )
    overall_df = weighted_metrics(
        outcomes_df, by, *(F.avg(name).alias(f"macro_{name}") for name in CLASS_METRICS)
    )
    return per_class_df.unionByName(
        overall_df.select(
            *by,
            stacked_summaries.alias("entry", *CLASS_METRICS),
            F.col("row_count").alias("support"),
        )
    )


def count_labels_by_score(outcomes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positive`` and ``negative`` labels per group and score, skipping other classes and null scores.

    ``outcomes_df`` may also hold unaggregated rows without ``row_count``.
    """
    weight = "row_count" if "row_count" in outcomes_df.columns else "1"
    return (
        outcomes_df.filter("actual in (0, 1) and score is not null")
        .groupBy(*by, "score")
        .agg(
            F.expr(f"sum({weight} * actual) as positive"),
            F.expr(f"sum({weight} * (1 - actual)) as negative"),
        )
    )


def compute_threshold_counts(
    scores_df: DataFrame, by: Sequence[str], bounded_groups: bool = False
) -> DataFrame:
    """Add ``true_positives``, ``false_positives`` and the group's class totals at each score threshold."""
    cumulative_df = add_running_aggregates(
        scores_df,
        by,
        [F.desc("score")],
        sum_before={"positives_above": "positive", "negatives_above": "negative"},
        totals={"positives": "positive", "negatives": "negative"},
        bounded_groups=bounded_groups,
    )
    return cumulative_df.selectExpr(
        "*",
        "positives_above + positive as true_positives",
        "negatives_above + negative as false_positives",
    )


def roc_points(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return every point of each group's ROC curve. A rate is null if its class is absent."""
    return compute_threshold_counts(scores_df, by).selectExpr(
        *by,
        "score as threshold",
        "true_positives",
        "false_positives",
        "try_divide(true_positives, positives) as tpr",
        "try_divide(false_positives, negatives) as fpr",
    )


def compute_precision_recall_points(
    scores_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return every point of the precision-recall curve for each group with at least one positive label."""
    return (
        compute_threshold_counts(scores_df, by)
        .filter("positives > 0")
        .selectExpr(
            *by,
            "score as threshold",
            "true_positives + false_positives as flagged",
            "true_positives / (true_positives + false_positives) as precision_score",
            "true_positives / positives as recall_score",
        )
    )


def compute_roc_auc(
    scores_df: DataFrame, by: Sequence[str], bounded_groups: bool = False
) -> DataFrame:
    """Compute the exact ``roc_auc`` from the output of ``count_labels_by_score``.

    Tied pairs count as half. The AUC is null unless both classes are present.
    """
    concordant_pairs = "sum(negative * (positives_above + positive / 2))"
    return (
        compute_threshold_counts(scores_df, by, bounded_groups)
        .groupBy(*by)
        .agg(
            F.sum("positive").alias("positives"),
            F.sum("negative").alias("negatives"),
            F.expr(
                f"try_divide({concordant_pairs}, double(sum(positive)) * sum(negative)) as roc_auc"
            ),
        )
    )


def compute_approx_roc_auc(
    df: DataFrame, by: Sequence[str], max_error: float
) -> DataFrame:
    """Estimate ``roc_auc`` within ``max_error`` for groups with both classes, using one quantile sketch per class."""
    sketches_df = sketch_two_samples(df, by, "score", F.col("actual") == 1, max_error)
    scores_df = sketches_df.withColumnsRenamed(
        {"number": "score", "first": "positive", "second": "negative"}
    )
    auc_df = compute_roc_auc(
        scores_df, [*by, "first_count", "second_count"], bounded_groups=True
    )
    return auc_df.selectExpr(
        *by, "first_count as positives", "second_count as negatives", "roc_auc"
    )


def compute_one_vs_rest_auc(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute one-vs-rest ROC AUC for each class in ``class_scores``, plus the group's macro and weighted averages."""
    per_class_df = df.select(
        *by, "actual", F.posexplode("class_scores").alias("class_index", "score")
    ).withColumns(
        {"actual": F.expr("int(actual = class_index)"), "score": finite("score")}
    )
    group_keys = [*by, "class_index"]
    total_exprs = {
        "areas": F.col("roc_auc"),
        "classes": F.expr("int(roc_auc is not null)"),
        "weighted_areas": F.expr("roc_auc * positives"),
        "weights": F.expr("if(roc_auc is null, 0, positives)"),
    }
    auc_df = compute_roc_auc(
        count_labels_by_score(per_class_df, group_keys), group_keys
    )
    return add_running_aggregates(
        auc_df, by, ["class_index"], totals=total_exprs, bounded_groups=True
    ).selectExpr(
        *auc_df.columns,
        "try_divide(areas, classes) as macro_auc",
        "try_divide(weighted_areas, weights) as weighted_auc",
    )


def evaluate(
    outcomes_df: DataFrame,
    by: Sequence[str],
    *extra_aggs: Column,
    bounded_groups: bool = False,
) -> DataFrame:
    """Compute ``weighted_metrics`` and ``roc_auc`` per group from outcomes counted by ``predicted`` and ``score``."""
    metrics_df = weighted_metrics(outcomes_df, by, *extra_aggs)
    auc_df = compute_roc_auc(count_labels_by_score(outcomes_df, by), by, bounded_groups)
    keyed_auc_df = auc_df.select(F.struct(*by).alias("_group"), "roc_auc")
    return (
        metrics_df.withColumn("_group", F.struct(*by))
        .join(keyed_auc_df, "_group", "left")
        .drop("_group")
    )


def confusion_matrix_aggregates() -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for ``weighted_metrics``; class 1 is positive."""
    cells = {
        "tp": (1, "correct"),
        "fp": (1, "chosen - correct"),
        "fn": (1, "support - correct"),
        "tn": (0, "correct"),
    }
    return [
        F.expr(f"sum(if(class = {label}, {count}, 0)) as {name}")
        for name, (label, count) in cells.items()
    ]


def failing_metrics(thresholds: MetricThresholds) -> Column:
    """Return the names of the metric columns below their minimum threshold. Null metrics count as failing."""
    return matching_names(
        {
            name: ~holds(settled(name) >= threshold)
            for name, threshold in thresholds.checked().items()
        }
    )


def meets_thresholds(
    metrics: Mapping[str, float | None], thresholds: MetricThresholds
) -> bool:
    """Return whether a model's metrics meet every threshold, using the same rule as ``failing_metrics``."""
    return all(
        metrics[name] is not None
        and round(metrics[name], COMPARISON_DECIMALS) >= threshold
        for name, threshold in thresholds.checked().items()
    )
