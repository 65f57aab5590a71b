"""Jobs that train churn models, evaluate them on held-out data and register those that pass.

Runs, model artifacts and the registry are stored in the output folder's ``ModelStore``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import (
    APPROVAL_THRESHOLDS,
    REGISTRATION_THRESHOLDS,
    SEED,
    FeatureSettings,
    MetricThresholds,
)
from modelwatch.functions.times import utc_now
from modelwatch.operators.classifiers import (
    ChurnModel,
    TrainingSet,
    hyperparameters,
    measure,
)
from modelwatch.operators.cleaning import (
    blank_to_null,
    select_labelled_rows,
    parse_numeric_columns,
)
from modelwatch.operators.evaluation import meets_thresholds
from modelwatch.operators.profiling import null_counts
from modelwatch.operators.scaling import fill_missing
from modelwatch.operators.scoring import class_probabilities
from modelwatch.operators.statistics import compute_medians
from modelwatch.runtime import (
    run_concurrently,
    records_to_dataframe,
    materialize,
    collect_records,
    ensure_min_parallelism,
)
from modelwatch.schemas import (
    CONTINUOUS_FEATURES,
    FEATURES,
    ID_COLUMN,
    LABEL_COLUMN,
    NUMERIC_FEATURES,
)
from modelwatch.sources.examples import read_examples, store_splits
from modelwatch.sources.inputs import read_customers
from modelwatch.sources.model_store import MODEL_NAME, ModelStore
from modelwatch.storage.tables import OutputFolder

STANDARDIZED_SETTINGS = FeatureSettings(scaled=FEATURES)
CORE_ACCOUNT_SETTINGS = FeatureSettings(
    inputs=("gender", "contract", "payment_method", *CONTINUOUS_FEATURES),
    derived=("tenure_charge_ratio", "avg_monthly_charges"),
)
_COMPARISON_SCHEMA = (
    "model_type string, train_rows bigint, test_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "accuracy double, f1_score double, roc_auc double, failure string, is_best boolean"
)

_log = logging.getLogger(__name__)


def _store_scores(
    model: ChurnModel, rows: DataFrame, columns: Sequence[str], out: OutputFolder
) -> DataFrame:
    scores_df = model.score(ensure_min_parallelism(rows)).selectExpr(
        ID_COLUMN, LABEL_COLUMN, *columns, "score", "probability", "prediction"
    )
    return out.table("training_scores").replace(scores_df)


def _create_empty_scores(examples_df: DataFrame, extra_fields_ddl: str) -> DataFrame:
    """Return an empty DataFrame with the ID, label and extra fields, for jobs that have no examples to score."""
    return records_to_dataframe(
        examples_df.sparkSession,
        [],
        f"{examples_df.select(ID_COLUMN, LABEL_COLUMN).schema.toDDL()}, {extra_fields_ddl}",
    )


def _log_and_stage(
    store: ModelStore, run: Mapping[str, Any], floors: MetricThresholds, model_name: str
) -> str | None:
    """Log the run and register its model in staging if it meets the thresholds. Return the model ID if registered."""
    store.log_runs(run)
    return (
        store.register(run, model_name)
        if meets_thresholds(run["metrics"], floors)
        else None
    )


def train_evaluate_register(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_type: str = "boosted_trees",
    params: Mapping[str, Any] | None = None,
    deploy: bool = False,
    model_name: str = MODEL_NAME,
    floors: MetricThresholds = REGISTRATION_THRESHOLDS,
    test_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Train a model and register it in staging if its test metrics meet the thresholds.

    If ``deploy`` is set, a passing model is also promoted to production. Returns every example with its score.
    """
    params = hyperparameters(model_type, params)
    out = OutputFolder(spark, output)
    started_at = utc_now()
    splits = store_splits(data_dir, {"test": test_share}, seed, out)
    if not splits.partitions():
        return _create_empty_scores(
            splits.read(),
            "split string, probability double, prediction int, passed boolean",
        )
    model = TrainingSet.prepare(splits.read(["train"])).fit(model_type, params)
    scores_df = _store_scores(model, splits.read(), ["split"], out)
    metrics = measure(scores_df.filter("split = 'test'"))

    store = ModelStore(out)
    run = store.save_run("train_evaluate_register", started_at, model, metrics)
    model_id = _log_and_stage(store, run, floors, model_name)
    if model_id and deploy:
        store.move(model_id, "production")
    return scores_df.drop("score").withColumn("passed", F.lit(model_id is not None))


def train_forest_and_approve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    params: Mapping[str, Any] | None = None,
    features: FeatureSettings = CORE_ACCOUNT_SETTINGS,
    floors: MetricThresholds = APPROVAL_THRESHOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Train a random forest on the core account features and register it in staging if it meets the thresholds.

    Also writes ``training_splits`` and a ``training_report`` with null counts, the feature manifest
    and churn-class metrics on the test set.
    """
    out = OutputFolder(spark, output)
    started_at = utc_now()
    splits = store_splits(data_dir, {"test": 0.2}, seed, out)
    model = TrainingSet.prepare(splits.read(["train"]), features).fit(
        "random_forest", params
    )
    scores_df = _store_scores(model, splits.read(), ["split"], out)
    metrics, raw_null_counts, feature_manifest = run_concurrently(
        spark,
        lambda: measure(scores_df.filter("split = 'test'")),
        lambda: collect_records(
            null_counts(
                parse_numeric_columns(splits.read()),
                [ID_COLUMN, *FEATURES, LABEL_COLUMN],
                ["split"],
            )
        ),
        lambda: collect_records(
            null_counts(
                model.features.transform(splits.read(["train"])),
                model.features.feature_names,
            )
        ),
    )
    store = ModelStore(out)
    run = store.save_run("train_forest_and_approve", started_at, model, metrics)
    approved = _log_and_stage(store, run, floors, MODEL_NAME) is not None
    out.document("training_report").write(
        {
            "approved": approved,
            "test_metrics": metrics,
            **_compute_churn_class_metrics(metrics),
            "feature_manifest": feature_manifest,
            "null_counts": raw_null_counts,
        }
    )
    return scores_df.drop("score").withColumn("approved", F.lit(approved))


def _compute_churn_class_metrics(metrics: Mapping[str, Any]) -> dict[str, Any]:
    tp, fp, fn, tn = (metrics[key] for key in ("tp", "fp", "fn", "tn"))
    return {
        "confusion_matrix": [[tn, fp], [fn, tp]],
        "churn_class": {
            "precision": tp and tp / (tp + fp),
            "recall": tp and tp / (tp + fn),
            "f1_score": tp and 2 * tp / (2 * tp + fp + fn),
        },
    }


def train_from_complete_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_type: str = "boosted_trees",
    params: Mapping[str, Any] | None = None,
    floors: MetricThresholds = REGISTRATION_THRESHOLDS,
) -> DataFrame:
    """Standardise and train on all raw rows with no missing values, writing them to ``processed_training_rows``.

    There is no holdout set, so the metrics used for registration are optimistically biased.
    """
    out = OutputFolder(spark, output)
    started_at = utc_now()
    complete_df = select_labelled_rows(
        parse_numeric_columns(blank_to_null(read_customers(spark, data_dir))).dropna()
    )
    output_features = ("tenure", "contract", "total_charges")
    if complete_df.isEmpty():
        z_score_ddl = ", ".join(f"z_{name} double" for name in output_features)
        return _create_empty_scores(
            complete_df, f"{z_score_ddl}, probability double, prediction int"
        )
    model = TrainingSet.prepare(complete_df, STANDARDIZED_SETTINGS).fit(
        model_type, params
    )
    z_score_exprs = [f"{name} as z_{name}" for name in output_features]
    scores_df, _ = run_concurrently(
        spark,
        lambda: _store_scores(model, complete_df, z_score_exprs, out),
        lambda: out.table("processed_training_rows").replace(
            model.features.transform(complete_df).drop(ID_COLUMN)
        ),
    )
    store = ModelStore(out)
    run = store.save_run(
        "train_from_complete_rows", started_at, model, measure(scores_df)
    )
    _log_and_stage(store, run, floors, MODEL_NAME)
    return scores_df.drop("score")


def train_and_select_best(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_types: Sequence[str] = (
        "boosted_trees",
        "random_forest",
        "logistic_regression",
        "svm",
    ),
    params: Mapping[str, Mapping[str, Any]] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train several model types concurrently on the same split, register them in staging and flag the best by F1.

    ``params`` holds hyperparameter overrides per model type. A failed run is reported without stopping the others.
    """
    runs = train_models_concurrently(
        data_dir,
        OutputFolder(spark, output),
        "train_and_select_best",
        model_types,
        params,
        seed,
    )
    return records_to_dataframe(spark, runs, _COMPARISON_SCHEMA)


def train_models_concurrently(
    data_dir: str,
    out: OutputFolder,
    experiment: str,
    model_types: Sequence[str],
    params: Mapping[str, Mapping[str, Any]] | None,
    seed: int,
) -> list[dict[str, Any]]:
    """Fit, evaluate, log and stage one model of each type. Return the runs with their comparison metrics."""
    store = ModelStore(out)
    splits = store_splits(data_dir, {"test": 0.2}, seed, out)
    training = TrainingSet.prepare(splits.read(["train"]))
    test_df = splits.read(["test"])
    runs = fit_and_log(store, experiment, training, model_types, params, test_df)
    successful_runs = [run for run in runs if "failure" not in run]
    for run in successful_runs:
        store.register(run, MODEL_NAME)
    best_run = max(successful_runs, key=lambda run: run["f1_score"], default=None)
    if best_run:
        _verify_saved_model(store, best_run, test_df)
    split_sizes = {"train_rows": training.row_count, "test_rows": test_df.count()}
    return [run | split_sizes | {"is_best": run is best_run} for run in runs]


def fit_and_log(
    store: ModelStore,
    experiment: str,
    training: TrainingSet,
    model_types: Sequence[str],
    params: Mapping[str, Mapping[str, Any]] | None,
    test: DataFrame | None = None,
) -> list[dict[str, Any]]:
    """Fit, save and log the model types concurrently, evaluating them on ``test`` if given.

    Failed runs are returned with the error message under the ``failure`` key.
    """
    started_at = utc_now()

    def train_model(model_type: str) -> dict[str, Any]:
        overrides = (params or {}).get(model_type, {})
        try:
            model = training.fit(model_type, overrides)
            metrics = {} if test is None else measure(model.score(test))
            return store.save_run(experiment, started_at, model, metrics) | metrics
        except Exception as error:
            _log.exception("training %s failed", model_type)
            run = store.failed_run(experiment, started_at, model_type, overrides)
            return run | {"failure": f"{type(error).__name__}: {error}"}

    runs = run_concurrently(
        training.vectors.sparkSession,
        *(partial(train_model, model_type) for model_type in model_types),
    )
    store.log_runs(*runs)
    return runs


def _verify_saved_model(
    store: ModelStore, run: Mapping[str, Any], test: DataFrame
) -> None:
    predicted_positives = (
        store.load(run["artifact_uri"]).score(test).agg(F.sum("prediction")).first()[0]
    )
    if predicted_positives != run["tp"] + run["fp"]:
        raise RuntimeError(
            f"the model saved at {run['artifact_uri']} does not predict as it did when trained"
        )


def train_svm_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cost: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Train a linear SVM. It has no probability estimates, so the probability columns use its 0/1 predictions."""
    splits = store_splits(data_dir, {"test": 0.2}, seed, OutputFolder(spark, output))
    if not splits.partitions():
        probability_ddl = "probability_class_0 double, probability_class_1 double"
        return _create_empty_scores(
            splits.read(),
            f"split string, margin double, prediction int, {probability_ddl}",
        )
    model = TrainingSet.prepare(splits.read(["train"])).fit("svm", {"C": cost})
    return model.score(splits.read()).select(
        ID_COLUMN,
        LABEL_COLUMN,
        "split",
        F.col("score").alias("margin"),
        "prediction",
        *class_probabilities(F.col("probability")),
    )


def fit_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L2-regularised logistic regression on standardised features and return its weights and odds ratios."""
    examples_df = materialize(parse_numeric_columns(read_examples(spark, data_dir)))
    medians, class_count = run_concurrently(
        spark,
        lambda: compute_medians(examples_df, NUMERIC_FEATURES),
        examples_df.select(LABEL_COLUMN).distinct().count,
    )
    weights = {}
    if class_count == 2:
        imputed_df = fill_missing(examples_df, medians, default=0.0)
        training = TrainingSet.prepare(
            imputed_df, replace(STANDARDIZED_SETTINGS, fill_missing=False)
        )
        weights = training.fit(
            "logistic_regression", {"standardize": False, "tolerance": 1e-12}
        ).weights()
    records = (
        {"term": term, "weight": weight, "odds_ratio": math.exp(weight)}
        for term, weight in weights.items()
    )
    return records_to_dataframe(
        spark, records, "term string, weight double, odds_ratio double"
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, *, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Rank features by their impurity-based importance in a random forest."""
    training = TrainingSet.prepare(materialize(read_examples(spark, data_dir)))
    importances = training.fit("random_forest", params).importances()
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    return records_to_dataframe(
        spark,
        (
            {
                "feature": name,
                "importance": importances[name],
                "feature_rank": rank,
                "in_top_ten": rank <= 10,
            }
            for rank, name in enumerate(ranked_features, start=1)
        ),
        "feature string, importance double, feature_rank int, in_top_ten boolean",
    )
