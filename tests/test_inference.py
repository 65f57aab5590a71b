"""Tests for inference with stored model weights."""

import math

import pytest

from modelwatch.plans import inference
from modelwatch.sources.monitoring_store import MonitoringStore
from modelwatch.storage.tables import FILE_FORMATS
from tests.support import (
    assert_same_rows,
    at,
    column,
    make_customer,
    append_records,
    collect_as_dict,
    request,
    read_records,
    version,
    weights,
)


@pytest.fixture
def waiting(spark, data):
    edge_case_weights = weights(
        tenure=0.05, unknown=9.0, monthly_charges=math.nan, **{"contract=a=b": 1.0}
    ) + [{"weight": 9.0}]
    versions = [
        version("old", "production", weights=weights(intercept=5.0)),
        version(
            "new",
            "production",
            trained_at=at(days=1),
            weights=weights(intercept=-3.0, tenure=0.05) + edge_case_weights,
        ),
        version("tree", "production", trained_at=at(days=2), model_name="other"),
    ]
    append_records(data, "model_versions", versions)
    append_records(
        data, "subscribers", [make_customer(tenure=10), make_customer(tenure=30)]
    )
    requests = [
        request(1, tenure=None),
        request(2, batch_id=2, tenure=90, contract="a=b", model_id="new"),
    ]
    append_records(
        data,
        "scoring_requests",
        [*requests, *requests, request(3, model_id="tree"), request(4, model_id="NEW")],
    )
    return data


def sigmoid(logit):
    return 1 / (1 + math.exp(-logit))


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_rerun_does_not_duplicate_predictions_or_alerts(
    spark, waiting, out, file_format
):
    for _ in range(2):
        predictions_df = inference.batch_inference(
            spark, waiting, out.path, file_format=file_format
        )

    expected = [(1, sigmoid(-1)), (2, sigmoid(7)), (3, sigmoid(-2)), (4, sigmoid(-2))]
    assert_same_rows(
        predictions_df.select("request_id", "probability_class_1").collect(), expected
    )
    assert collect_as_dict(
        out.table("batch_summaries").read(), "batch_id", "drift_detected"
    ) == {1: False, 2: True}
    assert sorted(
        MonitoringStore(out).alerts.read().select("title", "severity").collect()
    ) == [
        ("Drifted inputs", "CRITICAL"),
        ("Low confidence", "MEDIUM"),
        *[("Unusual churn rate", "CRITICAL")] * 2,
    ]


def test_rerun_scores_only_current_requests_with_current_threshold(
    spark, waiting, out, tmp_path
):
    inference.batch_inference(spark, waiting, out.path)
    for table_name in ("model_versions", "subscribers"):
        append_records(tmp_path, table_name, read_records(waiting, table_name))
    append_records(tmp_path, "scoring_requests", [request(5, batch_id=3)])
    assert column(
        inference.batch_inference(spark, str(tmp_path), out.path), "request_id"
    ) == [5]
    assert set(
        column(
            inference.batch_inference(spark, waiting, out.path, cut_off=0.1),
            "prediction",
        )
    ) == {1}

    stored_df = out.table("predictions").read().select("request_id", "prediction")
    assert sorted(stored_df.collect()) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 0)]
    assert collect_as_dict(
        out.table("batch_summaries").read(), "batch_id", "predicted_churners"
    ) == {1: 3, 2: 1, 3: 0}
    assert set(column(out.table("batch_drift").read(), "batch_id")) == {1, 2, 3}


def test_smoke_test_fails_on_empty_requests_or_nan_weights(spark, data):
    append_records(
        data,
        "model_versions",
        [version("a", "staging", weights=weights(intercept=1.0))],
    )
    append_records(data, "scoring_requests", [])
    assert inference.smoke_test_staged_model(spark, data).collect() == [
        ("a", 0, 0, None, False)
    ]
    append_records(
        data,
        "model_versions",
        [version("b", "staging", weights=weights(intercept=math.nan))],
    )
    append_records(data, "scoring_requests", [request(1)])
    assert inference.smoke_test_staged_model(spark, data).collect() == [
        ("b", 1, 0, None, False)
    ]


def test_selects_model_by_stage_or_version(spark, waiting):
    assert set(
        column(inference.batch_inference(spark, waiting, version="old"), "prediction")
    ) == {1}
    assert inference.batch_inference(spark, waiting, stage="staging").isEmpty()


def test_staged_model_without_weights_fails_smoke_test(spark, waiting):
    assert inference.smoke_test_staged_model(spark, waiting).isEmpty()
    append_records(
        waiting,
        "model_versions",
        [version("fit", "staging", weights=weights(intercept=-2.0, tenure=0.1))],
    )
    assert inference.smoke_test_staged_model(spark, waiting).collect() == [
        ("fit", 4, 4, 0.25, True)
    ]
    append_records(waiting, "model_versions", [version("hollow", "staging")])
    assert column(inference.smoke_test_staged_model(spark, waiting), "passed") == [
        False
    ]


def test_unsupported_file_formats_fail_fast(spark, data):
    with pytest.raises(ValueError, match="file format"):
        inference.batch_inference(spark, data, file_format="xml")
    with pytest.raises(ValueError, match="file format"):
        inference.export_predictions(spark, data, file_formats=["csv", "xml"])


def test_routes_requests_by_model_id(spark, waiting, either_path):
    assert_same_rows(
        inference.score_routed_requests(spark, waiting).collect(),
        [
            (1, "new", "scored", sigmoid(-3), 0),
            (2, "new", "scored", sigmoid(7), 1),
            (3, "tree", "no_artifact", None, None),
            (4, "NEW", "not_found", None, None),
        ],
    )
