"""Shared fixtures: a local Spark session, sample data, and selection of the small or distributed code path."""

import os

import pytest

from modelwatch.config import FeatureSettings
from modelwatch.operators import binned_trees, classifiers
from modelwatch.runtime import build_session
from modelwatch.storage.tables import OutputFolder
from tests.support import DISTRIBUTED_CONF, session_settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def data(tmp_path):
    """Create an empty directory for the test's input tables."""
    (tmp_path / "data").mkdir()
    return str(tmp_path / "data")


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def distributed(spark):
    with session_settings(spark, DISTRIBUTED_CONF):
        yield


@pytest.fixture(params=["small", "distributed"])
def either_path(request, spark):
    with session_settings(
        spark, DISTRIBUTED_CONF if request.param == "distributed" else {}
    ):
        yield


@pytest.fixture(scope="session")
def graded_set(spark):
    """Build a training set with low-cardinality features, so all tree implementations use the same thresholds."""
    cardinalities = {"a": 30, "b": 7, "c": 2, "d": 3, "e": 1}
    feature_exprs = (
        f"pmod(hash(id, '{name}'), {count}) as {name}"
        for name, count in cardinalities.items()
    )
    df = spark.range(9000).selectExpr("id", *feature_exprs)
    df = df.selectExpr("*", "int(pmod(hash(id), 60) < a + 4 * b * c + d) as label")
    return classifiers.TrainingSet.prepare(
        df, FeatureSettings(inputs=list(cardinalities), numbers=list(cardinalities))
    )


@pytest.fixture
def as_large(monkeypatch):
    """Return a function that forces the large-dataset path and makes the given estimators' ``fit`` fail the test."""

    def force_large_dataset_path(*estimators):
        monkeypatch.setattr(classifiers, "_MIN_ROWS_TO_BIN", 0)
        monkeypatch.setattr(binned_trees, "_MAX_ROWS_PER_TASK", 5000)
        for estimator in estimators:
            monkeypatch.setattr(
                estimator,
                "fit",
                lambda *_: pytest.fail("a large set was fitted row by row"),
            )

    return force_large_dataset_path
