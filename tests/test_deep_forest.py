"""Tests for random forests trained and evaluated on the executors."""

import pytest
from pyspark.ml.classification import RandomForestClassifier

from modelwatch.operators import binned_trees, classifiers
from modelwatch.operators.classifiers import Holdout


@pytest.fixture
def holdout(graded_set, monkeypatch):
    monkeypatch.setattr(classifiers, "_MIN_ROWS_TO_JUDGE_BINNED", 0)
    return Holdout(graded_set, graded_set.vectors, graded_set.row_count)


def correct_rows(model, training_set):
    return (
        model.classifier.transform(training_set.vectors)
        .filter("prediction = label")
        .count()
    )


def test_forest_without_sampling_matches_mllib_accuracy(holdout, as_large):
    params = {
        "n_estimators": 2,
        "max_depth": 16,
        "min_samples_leaf": 30,
        "max_features": "all",
        "bootstrap": False,
    }
    expected = correct_rows(
        holdout.training.fit("random_forest", params), holdout.training
    )
    as_large(RandomForestClassifier)
    assert holdout.correct_rows("random_forest", params) == expected


@pytest.mark.parametrize("depth, rows_per_task", [(16, 9000), (16, 2500), (2, 1000)])
def test_task_local_subtrees_match_trees_from_aggregated_histograms(
    holdout, as_large, monkeypatch, depth, rows_per_task
):
    as_large(RandomForestClassifier)
    monkeypatch.setattr(classifiers, "MAX_DEPTH", depth)
    params = {
        "n_estimators": 1,
        "max_depth": depth,
        "min_samples_leaf": 9,
        "max_features": "all",
        "bootstrap": False,
    }
    expected = correct_rows(
        holdout.training.fit("random_forest", params), holdout.training
    )
    monkeypatch.setattr(binned_trees, "ROWS_GROWN_IN_TASK", rows_per_task)
    assert holdout.correct_rows("random_forest", params) == expected


def test_holdout_evaluation_matches_fitted_forest(holdout, as_large):
    as_large(RandomForestClassifier)
    params = {"n_estimators": 11, "max_depth": 9, "min_samples_leaf": 2}
    expected = correct_rows(
        holdout.training.fit("random_forest", params), holdout.training
    )
    assert holdout.correct_rows("random_forest", params) == expected
