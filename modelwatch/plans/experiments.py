"""Jobs that report on tracked training runs and tuning studies, and promote the best runs.

When an output folder is given, the jobs also include the runs and trials logged there by training and tuning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import require_one_of
from modelwatch.functions.numbers import finite
from modelwatch.functions.times import timestamp_literal, utc_now
from modelwatch.operators import experiments
from modelwatch.operators.joins import join_lookup
from modelwatch.operators.parameter_importance import compute_parameter_importances
from modelwatch.operators.registry import metric_columns
from modelwatch.runtime import checkpoint
from modelwatch.schemas import METRICS
from modelwatch.sources.workspace import read_merged_table
from modelwatch.storage.tables import OutputFolder

# The hyperparameters of the supported model types, in report order.
TUNED_PARAMETERS = (
    "learning_rate",
    "max_depth",
    "n_estimators",
    "subsample",
    "num_leaves",
    "min_samples_leaf",
    "max_features",
    "bootstrap",
    "C",
    "penalty",
    "max_iter",
    "l1_ratio",
    "kernel",
    "gamma",
    "degree",
)


def compare_experiments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each experiment's run count and best run by F1 score. Missing metrics are treated as 0."""
    f1, accuracy = (
        F.coalesce(finite(f"metrics.{name}"), F.lit(0.0))
        for name in ("f1_score", "accuracy")
    )
    output_columns = [
        F.col("run_id").alias("best_run_id"),
        f1.alias("best_f1_score"),
        accuracy.alias("best_accuracy"),
    ]
    best_runs = experiments.best_runs(
        read_merged_table(spark, data_dir, output, "tracking_runs"), f1, output_columns
    )
    return best_runs.withColumnRenamed("run_count", "total_runs")


def promote_best_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    metric: str = "f1_score",
    lower_is_better: bool = False,
    promoted_at: datetime | None = None,
) -> DataFrame:
    """Promote each experiment's best run with a model artifact to production.

    Upserts one record per experiment into ``production_runs``; experiments with no eligible run are unchanged.
    """
    require_one_of("metric", metric, METRICS)
    score = finite(f"metrics.{metric}")
    runs = read_merged_table(spark, data_dir, output, "tracking_runs")
    eligible_runs = runs.filter(score.isNotNull() & F.isnotnull("artifact_uri"))
    output_columns = [
        "run_id",
        "model_type",
        "artifact_uri",
        "started_at",
        *metric_columns(),
    ]
    best_runs = experiments.best_runs(
        eligible_runs.fillna("unknown", "model_type"),
        -score if lower_is_better else score,
        output_columns,
    )
    promoted_runs = checkpoint(
        best_runs.withColumnRenamed("run_count", "eligible_runs")
    )
    records = promoted_runs.withColumns(
        {
            "chosen_by": F.lit(metric),
            "promoted_at": timestamp_literal(promoted_at or utc_now()),
        }
    )
    OutputFolder(spark, output).table("production_runs").upsert(
        records, ["experiment_name"]
    )
    return promoted_runs


def importance_stability(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    min_correlation: float = 0.8,
) -> DataFrame:
    """Check whether feature importances are stable between consecutive runs of each experiment."""
    runs = read_merged_table(spark, data_dir, output, "tracking_runs")
    comparison = experiments.compare_importances(runs, min_correlation, top=10)
    return comparison.withColumnRenamed("top_overlap", "top_ten_overlap")


def trial_running_best(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each study's completed trials with the running best score."""
    trials = read_merged_table(spark, data_dir, output, "tuning_trials")
    return experiments.running_best(trials.drop("params")).drop("trial_state")


def compare_studies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    prefix: str = "churn_",
) -> DataFrame:
    """Summarise and rank the studies named ``prefix...``; write ``study_comparison`` with the best hyperparameters."""
    trials = read_merged_table(spark, data_dir, output, "tuning_trials").filter(
        F.col("study_name").startswith(prefix)
    )
    comparison_table = OutputFolder(spark, output).table(
        "study_comparison", file_format="json"
    )
    return comparison_table.replace(experiments.rank_studies(trials)).drop(
        "best_params"
    )


def trial_parameter_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    parameters: Sequence[str] = TUNED_PARAMETERS,
) -> DataFrame:
    """Return completed trials with one column per hyperparameter, for studies with more than one trial."""
    trials = read_merged_table(spark, data_dir, output, "tuning_trials")
    multi_trial_studies = trials.groupBy("study_name").count().filter("count > 1")
    parameter_columns = [
        experiments.setting_column(F.col("settings"), name) for name in parameters
    ]
    return (
        join_lookup(
            trials.filter(experiments.is_complete()),
            multi_trial_studies,
            "study_name",
            "left_semi",
        )
        .withColumn("settings", experiments.trial_settings())
        .select("trial_id", "study_name", "score", *parameter_columns)
    )


def trial_parameter_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hyperparameter importances for each study."""
    return compute_parameter_importances(
        read_merged_table(spark, data_dir, output, "tuning_trials")
    )
