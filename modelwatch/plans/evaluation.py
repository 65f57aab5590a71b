"""Model evaluation jobs, based on the logged predictions that have a ground-truth label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import EVALUATION_THRESHOLDS, MetricThresholds
from modelwatch.functions.columns import total
from modelwatch.functions.numbers import settled
from modelwatch.functions.times import month_of
from modelwatch.operators import evaluation
from modelwatch.operators.cleaning import deduplicate_by_key
from modelwatch.operators.joins import join_lookup
from modelwatch.runtime import checkpoint, materialize
from modelwatch.schemas import ID_COLUMN, METRICS
from modelwatch.sources.inputs import read_customers, read_table
from modelwatch.storage.tables import OutputFolder

_MODEL_KEYS = ["model_id"]


def _load_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = evaluation.select_labelled_predictions(
        read_table(spark, data_dir, "prediction_log")
    )
    return evaluation.count_outcomes(predictions, _MODEL_KEYS, "predicted")


def _load_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.count_labels_by_score(
        evaluation.select_scored_predictions(
            read_table(spark, data_dir, "prediction_log")
        ),
        _MODEL_KEYS,
    )


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    thresholds: MetricThresholds = EVALUATION_THRESHOLDS,
) -> DataFrame:
    """Compute each model's five metrics, check the minimum thresholds, and flag the model with the best mean.

    Writes ``evaluation_reports``: one JSON object per model that also includes its failing metrics,
    confusion matrix and per-class metrics.
    """
    prediction_log = read_table(spark, data_dir, "prediction_log")
    predictions = evaluation.select_labelled_predictions(
        prediction_log, evaluation.probability_score()
    )
    outcome_counts = materialize(
        evaluation.count_outcomes(predictions, _MODEL_KEYS, "predicted", "score")
    )
    class_metrics = F.sort_array(
        F.collect_list(F.struct("class", *evaluation.CLASS_METRICS, "support"))
    ).alias("classes")
    confusion_matrices = (
        evaluation.confusion_matrix_cells(outcome_counts, _MODEL_KEYS)
        .groupBy(*_MODEL_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("actual", "predicted", "row_count"))
            ).alias("confusion_matrix")
        )
    )
    failing_metrics = evaluation.failing_metrics(thresholds)
    model_metrics = checkpoint(
        evaluation.evaluate(outcome_counts, _MODEL_KEYS, class_metrics)
        .withColumns(
            {"failing_metrics": failing_metrics, "passed": F.size(failing_metrics) == 0}
        )
        .withColumn("composite", total(map(F.col, METRICS)) / len(METRICS))
        .join(confusion_matrices, _MODEL_KEYS)
    )
    best_model = model_metrics.filter("composite is not null").agg(
        F.min_by("model_id", F.struct(-settled("composite"), "model_id"))
    )
    reports = model_metrics.withColumn(
        "is_best", F.col("model_id").eqNullSafe(best_model.first()[0])
    )
    OutputFolder(spark, output).table("evaluation_reports", file_format="json").replace(
        reports
    )
    return reports.select(
        *_MODEL_KEYS, "row_count", *METRICS, "passed", "composite", "is_best"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class, including zero-count cells."""
    return evaluation.confusion_matrix_cells(
        _load_outcome_counts(spark, data_dir), _MODEL_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, plus accuracy and macro and weighted averages."""
    return evaluation.compute_classification_report(
        _load_outcome_counts(spark, data_dir), _MODEL_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's exact ROC curve."""
    return evaluation.roc_points(_load_score_counts(spark, data_dir), _MODEL_KEYS)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's exact precision-recall curve, for choosing a decision threshold."""
    return evaluation.compute_precision_recall_points(
        _load_score_counts(spark, data_dir), _MODEL_KEYS
    )


def roc_auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC per class for multi-class models, with macro and weighted averages."""
    prediction_log = read_table(spark, data_dir, "prediction_log").filter(
        "actual is not null and class_scores is not null"
    )
    return evaluation.compute_one_vs_rest_auc(
        deduplicate_by_key(
            prediction_log, "prediction_id", *_MODEL_KEYS, "actual", "class_scores"
        ),
        _MODEL_KEYS,
    )


def roc_auc_approx(
    spark: SparkSession, data_dir: str, *, max_error: float = 0.005
) -> DataFrame:
    """Approximate each model's monthly ROC AUC to within ``max_error``, without sorting the scores."""
    prediction_log = read_table(spark, data_dir, "prediction_log")
    scored_predictions = evaluation.select_scored_predictions(
        prediction_log, month_of("scored_at").alias("month_start")
    )
    return evaluation.compute_approx_roc_auc(
        scored_predictions, [*_MODEL_KEYS, "month_start"], max_error
    )


def metrics_by_segment(
    spark: SparkSession, data_dir: str, *, segment: str = "contract"
) -> DataFrame:
    """Compute each model's metrics by customer segment, using ``unknown`` for unmatched customers or null values.

    If a customer has conflicting rows, the minimum segment value is used so that each prediction counts once.
    """
    customers = read_customers(spark, data_dir).filter(F.isnotnull(ID_COLUMN))
    segment_lookup = customers.groupBy(ID_COLUMN).agg(
        F.min(segment).cast("string").alias(segment)
    )
    prediction_log = read_table(spark, data_dir, "prediction_log").select(
        "prediction_id", *_MODEL_KEYS, ID_COLUMN, "actual", "predicted"
    )
    segmented_predictions = join_lookup(
        prediction_log.dropna(subset=["actual", "predicted"]), segment_lookup, ID_COLUMN
    ).fillna("unknown", segment)
    group_keys = [*_MODEL_KEYS, segment]
    outcome_counts = evaluation.count_outcomes(
        evaluation.select_labelled_predictions(segmented_predictions, segment),
        group_keys,
        "predicted",
    )
    metrics = evaluation.weighted_metrics(
        outcome_counts,
        group_keys,
        F.expr("sum(if(class = 1, chosen, 0)) / sum(support) as predicted_rate"),
        F.expr("sum(if(class = 1, support, 0)) / sum(support) as actual_rate"),
    )
    return metrics.drop("precision_score", "recall_score")
