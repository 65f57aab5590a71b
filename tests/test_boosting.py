"""Tests for gradient-boosted trees trained on binned features."""

import pytest
from pyspark.ml.classification import GBTClassifier


def test_trees_have_one_leaf_when_min_samples_leaf_prevents_splits(
    graded_set, as_large
):
    as_large(GBTClassifier)
    model = graded_set.fit(
        "boosted_trees", {"n_estimators": 2, "max_depth": 2, "min_samples_leaf": 9000}
    )
    assert model.classifier.totalNumNodes == 2
