"""Tests for random forests trained on binned features."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassifier

from modelwatch.config import FeatureSettings
from modelwatch.operators import forest
from modelwatch.operators.classifiers import ChurnModel, TrainingSet


def predict_probabilities(model, training_set):
    return np.array(
        [
            row.probability[1]
            for row in model.classifier.transform(training_set.vectors).collect()
        ]
    )


def test_forest_matches_mllib_without_random_sampling(graded_set, as_large):
    params = {
        "n_estimators": 2,
        "max_depth": 7,
        "min_samples_leaf": 30,
        "max_features": "all",
        "bootstrap": False,
    }
    expected = graded_set.fit("random_forest", params)
    as_large(RandomForestClassifier)
    actual = graded_set.fit("random_forest", params)
    assert actual.classifier.totalNumNodes == expected.classifier.totalNumNodes
    assert predict_probabilities(actual, graded_set) == pytest.approx(
        predict_probabilities(expected, graded_set)
    )
    assert actual.importances() == pytest.approx(expected.importances())


def test_sampling_varies_by_tree_but_not_by_parallelism_or_pass_count(
    graded_set, as_large, monkeypatch
):
    as_large(RandomForestClassifier)
    params = {"n_estimators": 2, "max_depth": 3}
    first_model = graded_set.fit("random_forest", params)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(forest, "_CELLS_PER_PASS", 1)
    second_model = graded_set.fit("random_forest", params)
    assert (
        predict_probabilities(first_model, graded_set)
        == predict_probabilities(second_model, graded_set)
    ).all()
    assert (
        len({str(tree.featureImportances) for tree in first_model.classifier.trees})
        == 2
    )


def test_single_class_data_produces_trees_without_splits(spark, as_large):
    as_large(RandomForestClassifier)
    df = spark.range(50).selectExpr("0 as label", "id as tenure")
    training_set = TrainingSet.prepare(
        df, FeatureSettings(inputs=["tenure"], numbers=["tenure"])
    )
    model = training_set.fit("random_forest", {"n_estimators": 2, "max_depth": 2})
    assert (
        model.importances() == {"tenure": 0}
        and not predict_probabilities(model, training_set).any()
    )


def test_large_forest_batch_scoring_matches_saved_model(
    spark, graded_set, as_large, monkeypatch, out
):
    as_large(RandomForestClassifier)
    model = graded_set.fit("random_forest", {"n_estimators": 7, "max_depth": 8})
    model.save(out)
    feature_exprs = (
        f"pmod(hash(id, '{name}'), {count}) / 2 - 1 as {name}"
        for name, count in zip("abcde", (70, 20, 7, 9, 4))
    )
    df = spark.range(0, 61_000, numPartitions=1).selectExpr("id", *feature_exprs)
    expected = ChurnModel.load(out).score(df, 0.4).toArrow().to_pydict()
    monkeypatch.setattr(
        model.classifier,
        "transform",
        lambda *_: pytest.fail("a large forest scored row by row"),
    )
    assert model.score(df, 0.4).toArrow().to_pydict() == expected
