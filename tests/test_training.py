"""Tests for training, tuning and rebuilding. Most use small ensembles, since MLlib runs one job per tree level."""

import math
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from modelwatch.config import FeatureSettings, MetricThresholds
from modelwatch.operators.classifiers import MODEL_KINDS, TrainingSet, hyperparameters
from modelwatch.plans import training
from modelwatch.plans.inference import batch_inference
from modelwatch.plans.rebuild import BuildConfig, rebuild_changed_stages
from modelwatch.schemas import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from modelwatch.sources.model_store import ModelStore
from modelwatch.storage import files
from tests.support import (
    column,
    make_customer,
    append_records,
    read_customers_pandas,
    collect_as_dict,
    pairwise_auc,
    read_records,
)

SMALL_FOREST_PARAMS = {"n_estimators": 8, "max_depth": 4}


def assert_valid_holdout(scores_pdf, score_col):
    """Assert a stratified 20% holdout (rounded up per label) meets accuracy and AUC thresholds, and return it."""
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    assert Counter(test_pdf.label) == {
        label: math.ceil(size / 5) for label, size in Counter(scores_pdf.label).items()
    }
    assert (test_pdf.label == test_pdf.prediction).mean() >= 0.75 and pairwise_auc(
        test_pdf.label, test_pdf[score_col]
    ) >= 0.8
    return test_pdf


def test_ensembles_use_expected_default_hyperparameters(spark):
    gbt, forest = (
        MODEL_KINDS[kind].build(hyperparameters(kind), 1)
        for kind in ("boosted_trees", "random_forest")
    )
    assert (gbt.getMaxIter(), gbt.getMaxDepth(), gbt.getStepSize()) == (100, 5, 0.1)
    assert (gbt.getSubsamplingRate(), forest.getNumTrees(), forest.getMaxDepth()) == (
        0.8,
        100,
        10,
    )


def test_duplicate_training_rows_are_preserved_without_partition_skew(spark):
    df = spark.range(30_000).selectExpr(
        "int(id < 10) as label", "if(id < 10, id, -1) as tenure"
    )
    vectors_df = TrainingSet.prepare(
        df, FeatureSettings(inputs=["tenure"], numbers=["tenure"])
    ).vectors
    partition_sizes = column(
        vectors_df.selectExpr("spark_partition_id() as task").groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 15_000


@pytest.mark.parametrize(
    "name",
    ["train_svm_classifier", "train_evaluate_register", "train_from_complete_rows"],
)
def test_no_valid_labels_returns_empty_result_with_same_schema(spark, data, name):
    job = getattr(training, name)
    job_kwargs = {} if "svm" in name else {"model_type": "logistic_regression"}
    append_records(data, "subscribers", [make_customer(churn="maybe")])
    empty_df = job(spark, data, **job_kwargs)
    append_records(
        data, "subscribers", [make_customer(tenure=tenure) for tenure in range(6)]
    )
    assert (
        empty_df.isEmpty() and empty_df.dtypes == job(spark, data, **job_kwargs).dtypes
    )


def test_model_below_thresholds_is_logged_but_not_registered(spark, small_data, out):
    job_kwargs = {
        "model_type": "leafwise_boosting",
        "params": {"n_estimators": 2},
        "floors": MetricThresholds(accuracy=1),
    }
    scores_df = training.train_evaluate_register(
        spark, small_data, out.path, deploy=True, **job_kwargs
    )
    store = ModelStore(out)
    assert set(column(scores_df, "passed")) == {False}
    assert (store.runs.read().count(), store.registry.read().count()) == (1, 0)


def test_approved_forest_is_registered_in_staging(spark, medium_data, out):
    scores_pdf = training.train_forest_and_approve(
        spark, medium_data, out.path, params={"n_estimators": 30}
    ).toPandas()
    test_pdf = assert_valid_holdout(scores_pdf, "probability")
    report = out.document("training_report").read()
    assert (
        report["confusion_matrix"]
        == pd.crosstab(test_pdf.label, test_pdf.prediction).values.tolist()
    )
    assert [entry["null_count"] for entry in report["feature_manifest"]] == [0] * 8
    assert scores_pdf.approved.all() and column(
        ModelStore(out).registry.read(), "stage"
    ) == ["staging"]


def test_missing_label_column_raises(spark, small_data, data):
    spark.read.parquet(f"{small_data}/subscribers.parquet").drop("churn").write.parquet(
        f"{data}/subscribers.parquet"
    )
    with pytest.raises(ValueError, match="churn"):
        training.train_forest_and_approve(spark, data)


def test_complete_rows_are_standardised(spark, small_data, out):
    scores_pdf = training.train_from_complete_rows(
        spark, small_data, out.path, params=SMALL_FOREST_PARAMS
    ).toPandas()
    raw_pdf = read_customers_pandas(small_data)
    complete_pdf = raw_pdf[
        raw_pdf.churn.isin(["Yes", "No"])
        & ~(raw_pdf[list(CATEGORICAL_FEATURES)] == " ").any(axis=1)
    ].dropna()
    for name, values in {
        "z_contract": pd.factorize(complete_pdf.contract, sort=True)[0],
        "z_tenure": complete_pdf.tenure,
    }.items():
        values = np.asarray(values, float)
        assert np.sort(scores_pdf[name]) == pytest.approx(
            np.sort((values - values.mean()) / values.std())
        )
    assert pairwise_auc(scores_pdf.label, scores_pdf.probability) >= 0.8
    assert out.table("processed_training_rows").read().columns == [*FEATURES, "label"]


def test_training_continues_when_one_model_type_fails(spark, medium_data, out):
    params = {"boosted_trees": {"depth": 3}, "random_forest": {"n_estimators": 10}}
    failed, *succeeded = training.train_and_select_best(
        spark, medium_data, out.path, params=params
    ).collect()
    assert "depth" in failed.failure and failed.f1_score is None and not failed.is_best
    for row in succeeded:
        assert row.tp + row.fp + row.fn + row.tn == row.test_rows
        assert row.accuracy == pytest.approx((row.tp + row.tn) / row.test_rows)
        assert row.accuracy >= 0.75 and row.roc_auc >= 0.8
        assert row.is_best == (
            row is max(succeeded, key=lambda result: result.f1_score)
        )
    store = ModelStore(out)
    assert Counter(column(store.runs.read(), "run_status")) == {
        "FINISHED": 3,
        "FAILED": 1,
    }
    assert column(store.registry.read(), "stage") == ["staging"] * 3


def test_all_model_types_handle_single_class_data(spark, data):
    append_records(
        data, "subscribers", (make_customer(customer_id=n, tenure=n) for n in range(12))
    )
    params = dict.fromkeys(["boosted_trees", "random_forest"], {"n_estimators": 2})
    results_df = training.train_and_select_best(spark, data, params=params)
    assert (
        results_df.select("failure", "accuracy", "roc_auc").collect()
        == [(None, 1.0, None)] * 4
    )


def test_svm_uses_hard_predictions_as_probabilities(spark, medium_data):
    pdf = training.train_svm_classifier(spark, medium_data).toPandas()
    assert_valid_holdout(pdf, "margin")
    assert (pdf.prediction == (pdf.margin > 0)).all() and (
        pdf.probability_class_0 == 1 - pdf.prediction
    ).all()


def test_logistic_weights_match_newton_raphson_solution(spark, small_data):
    raw_pdf = read_customers_pandas(small_data, distinct=True)
    labelled_pdf = raw_pdf[raw_pdf.churn.isin(["Yes", "No"])]
    numeric_pdf = labelled_pdf[list(NUMERIC_FEATURES)].astype(float)
    encoded = {
        name: pd.factorize(labelled_pdf[name].fillna("nan"), sort=True)[0]
        for name in CATEGORICAL_FEATURES
    }
    features_pdf = numeric_pdf.fillna(numeric_pdf.median()).assign(**encoded)
    features_pdf = (
        (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    ).assign(intercept=1.0)
    x = features_pdf.values
    y = (labelled_pdf.churn == "Yes").values
    penalty = np.diag([1.0] * 19 + [0.0])
    optimum = np.zeros(20)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ optimum))
        optimum -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ optimum
        )

    fitted_weights = collect_as_dict(
        training.fit_logistic_weights(spark, small_data), "term", "weight"
    )
    assert fitted_weights == pytest.approx(
        dict(zip(features_pdf.columns, optimum)), abs=1e-4
    )


def test_feature_importance_ranks_tenure_and_contract_above_weak_features(
    spark, medium_data
):
    ranked_df = training.forest_feature_importance(
        spark, medium_data, params={"n_estimators": 20}
    )
    importances = collect_as_dict(ranked_df, "feature", "importance")
    assert sum(importances.values()) == pytest.approx(1) and sorted(
        column(ranked_df, "feature_rank")
    ) == list(range(1, 20))
    assert min(importances["tenure"], importances["contract"]) > max(
        importances["gender"], importances["partner"], importances["phone_service"]
    )


def test_rebuild_reruns_only_stale_stages(spark, small_data, data, out, monkeypatch):
    append_records(data, "subscribers", read_records(small_data, "subscribers"))
    tree_config = BuildConfig(params={"n_estimators": 2})
    logistic_config = BuildConfig(model_type="logistic_regression")

    def run_builds(*builds):
        stage_results = rebuild_changed_stages(
            spark, data, out.path, builds=builds
        ).collect()
        return (
            "".join("x" if row.executed else "." for row in stage_results),
            stage_results,
        )

    executed_mask, stage_results = run_builds(
        BuildConfig(stop_after="features"), tree_config, logistic_config
    )
    assert executed_mask == "xxx" + "...xx" + "...xx"
    *_, feature_stage, train_stage, eval_stage = stage_results
    assert (
        feature_stage.row_count == train_stage.row_count + eval_stage.row_count
        and eval_stage.roc_auc > 0.75
    )

    with pytest.raises(ValueError, match="model type"):
        run_builds(BuildConfig(model_type="unknown"))
    assert (
        run_builds(logistic_config, replace(logistic_config, cut_off=0.3))[0]
        == "....." + "....x"
    )
    append_records(data, "subscribers", [make_customer()])
    assert run_builds(BuildConfig(stop_after="validation"))[0] == "xx"
    monkeypatch.setattr(
        files,
        "exists",
        lambda spark, path: "validated/data" not in path and Path(path).exists(),
    )
    assert run_builds(BuildConfig(stop_after="validation"))[0] == ".x"
