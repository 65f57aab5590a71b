"""Tests that monitoring results match for small (unsplit) and large (range-partitioned) batches. Rows are synthetic."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from modelwatch.config import DriftRules
from modelwatch.operators import drift, ordering
from modelwatch.plans import monitoring
from modelwatch.plans.drift import batch_drift_reports
from modelwatch.schemas import CONTINUOUS_FEATURES
from modelwatch.sources.inputs import read_customers, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_customer,
    append_records,
    request,
)


@pytest.fixture
def long_from_twenty_rows(distributed, monkeypatch):
    monkeypatch.setattr(ordering, "_ALWAYS_SHORT_ROWS", 19)


def prediction(prediction_id, actual, probability, **overrides):
    defaults = {
        "model_id": "m",
        "batch_id": 1,
        "scored_at": at(minutes=prediction_id),
        "predicted": 1,
    }
    return {
        "prediction_id": prediction_id,
        "actual": actual,
        "probability": probability,
        **defaults,
        **overrides,
    }


@pytest.mark.parametrize(
    ("size", "key", "expected"),
    [
        (300_000, "if(id % 5 = 0, null, id % 1000)", {False: 60_000, True: 240_000}),
        (300_000, "id % 1000", {True: 300_000}),
        (300_000, "id % 2", {False: 300_000}),
        (0, "id", {}),
    ],
)
def test_only_large_groups_are_processed_separately(
    spark, distributed, size, key, expected
):
    df = spark.range(size).selectExpr(f"{key} as key")
    flagged_df = ordering.apply_by_group_size(
        df,
        ["key"],
        lambda subset_df, short: subset_df.withColumn("short", F.lit(short)),
    )
    assert dict(flagged_df.groupBy("short").count().collect()) == expected


def test_small_batches_are_not_range_partitioned(spark, data, distributed, monkeypatch):
    append_records(data, "subscribers", [make_customer(tenure=i) for i in range(30)])
    append_records(
        data,
        "scoring_requests",
        [request(i, tenure=90, gender="?", partner="?") for i in range(9)],
    )
    append_records(
        data, "prediction_log", [prediction(i, i % 2, i / 10) for i in range(9)]
    )
    monkeypatch.setattr(
        ordering,
        "cut_into_ranges",
        partition_spy := Mock(wraps=ordering.cut_into_ranges),
    )
    assert_matches_sql(
        monitoring.monitor_and_dispatch_alerts(spark, data),
        "monitor_and_dispatch_alerts",
        data,
    )
    sort_keys = {
        str(key) for call in partition_spy.call_args_list for key in call.args[1]
    }
    assert sort_keys and "batch_id" not in sort_keys


def test_snapshots_handle_dirty_rows_in_small_and_large_batches(
    spark, data, long_from_twenty_rows
):
    dirty_rows = [
        *[prediction(1, 1, 0.9)] * 2,
        prediction(2, 0, 0.9),
        prediction(2, 0, 0.1),
        prediction(3, 1, None),
        prediction(4, 2, 0.5),
        prediction(5, None, 0.5),
        prediction(6, 1, 0.5, model_id=None),
    ]
    append_records(
        data,
        "prediction_log",
        dirty_rows
        + [
            row | {"batch_id": batch_id}
            for row in dirty_rows * 5
            for batch_id in (2, None)
        ],
    )
    log_df = read_table(spark, data, "prediction_log")
    snapshots_df = monitoring._build_batch_snapshots(log_df).select(
        "snapshot_id", "logged_at", "accuracy", "roc_auc", "data_size"
    )
    assert_same_rows(
        snapshots_df.collect(),
        [(batch_id, at(minutes=4), 0.4, 0.75, 5) for batch_id in (1, 2)],
    )
    assert monitoring._build_batch_snapshots(log_df.limit(0)).isEmpty()


def test_drift_reports_handle_dirty_rows_in_small_and_large_batches(
    spark, data, long_from_twenty_rows
):
    dirty_rows = [
        *(request(i, tenure=90) for i in range(8)),
        request(0, tenure=None, total_charges=" "),
    ]
    append_records(data, "subscribers", [make_customer(tenure=i) for i in range(30)])
    append_records(
        data,
        "scoring_requests",
        dirty_rows * 2
        + [row | {"batch_id": None, "gender": None} for row in dirty_rows * 5],
    )
    input_dfs = read_customers(spark, data), read_table(spark, data, "scoring_requests")
    reports_df = batch_drift_reports(
        *input_dfs, DriftRules(continuous=CONTINUOUS_FEATURES)
    )
    actual = reports_df.select("batch_id", "current_rows", "drifted_features").collect()
    assert_same_rows(actual, [(1, 9, ["tenure"]), (None, 9, ["tenure"])])


def test_grouped_drift_statistics_match_individual_checks(spark, long_from_twenty_rows):
    reference_df = spark.range(200).selectExpr(
        "id % 9 * 10D as x", "string(id % 4) as kind"
    )
    current_df = spark.range(118).selectExpr(
        "if(id < 18, 1, null) as batch",
        "nullif(id * 7 % 110 - 10D, 4) as x",
        "nullif(string(id % 6), '0') as kind",
    )
    rules = DriftRules(continuous=["x"])
    features = reference_df.columns
    grouped_df = drift.check_groups(
        drift.feature_counts(reference_df, features),
        current_df,
        ["batch"],
        features,
        ["x"],
        0.05,
    )
    expected = [
        (batch_id, row.feature, row.statistic, row.p_value)
        for batch_id, predicate in ((1, "batch = 1"), (None, "batch is null"))
        for row in drift.check_feature_drift(
            reference_df, current_df.filter(predicate), features, rules
        ).collect()
    ]
    assert_same_rows(
        grouped_df.select("batch", "feature", "statistic", "p_value").collect(),
        expected,
    )
