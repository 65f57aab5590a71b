"""Compare logistic regressions fitted in shared passes over the data with individually fitted models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from modelwatch.config import FeatureSettings
from modelwatch.operators import logistic
from modelwatch.operators.classifiers import TrainingSet, hyperparameters


def test_weights_and_scores_match_individual_fits(spark):
    rng = np.random.default_rng(2)
    a, b, noise = rng.normal(size=(3, 400))
    pandas_df = pd.DataFrame(
        {"a": 1000 + 50 * a, "like_a": a + b / 3, "noise": noise, "flat": 0.1}
    )
    feature_cols = list(pandas_df.columns)
    labels = (2 * a - b + rng.logistic(size=400) > 1).astype("int32")
    df = spark.createDataFrame(pandas_df.assign(label=labels))
    overrides = [{"C": 100}, {"C": 0.001, "penalty": "l1"}, {"C": 0.2, "penalty": "l1"}]
    overrides += [
        {"C": 0.05, "penalty": "elasticnet", "l1_ratio": 0.3, "standardize": enabled}
        for enabled in (True, False)
    ]
    param_grid = [
        hyperparameters("logistic_regression", override) for override in overrides
    ]
    weights = logistic.fit_weights(df, feature_cols, param_grid)

    training_set = TrainingSet.prepare(
        df,
        FeatureSettings(inputs=feature_cols, numbers=feature_cols, fill_missing=False),
    )
    for params, actual_weights, score in zip(
        param_grid,
        weights,
        logistic.compute_weighted_f1_scores(df, feature_cols, weights),
    ):
        reference = training_set.fit(
            "logistic_regression", params | {"tolerance": 1e-10}
        ).classifier
        assert actual_weights == pytest.approx(
            [reference.intercept, *reference.coefficients.toArray()], rel=1e-4, abs=1e-5
        )
        assert score == pytest.approx(
            MulticlassClassificationEvaluator().evaluate(
                reference.transform(training_set.vectors)
            )
        )


@pytest.mark.parametrize("label", ["0", "1", "int(id > 4)"])
def test_handles_single_class_separable_classes_and_empty_validation_set(spark, label):
    df = spark.range(0, 10, 1, 1).selectExpr(f"{label} as label", "id as x")
    weights = logistic.fit_weights(
        df, ["x"], [hyperparameters("logistic_regression", {"C": 100, "penalty": "l1"})]
    )
    assert logistic.compute_weighted_f1_scores(df, ["x"], weights) == [1]
    assert logistic.compute_weighted_f1_scores(df.limit(0), ["x"], weights) == [0]
