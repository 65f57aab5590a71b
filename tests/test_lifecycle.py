"""Integration tests for jobs that read each other's results from a shared output directory."""

from pathlib import Path

import pytest

from modelwatch.config import MetricThresholds
from modelwatch.operators.classifiers import MODEL_KINDS
from modelwatch.plans import (
    alerts,
    drift,
    experiments,
    inference,
    lifecycle,
    monitoring,
    registry,
)
from modelwatch.sources.inputs import read_table
from modelwatch.sources.model_store import MODEL_NAME, ModelStore
from modelwatch.sources.monitoring_store import MonitoringStore
from tests.support import (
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

SMALL_FOREST_PARAMS = {"n_estimators": 8, "max_depth": 4}


def test_end_to_end_from_training_to_alert_resolution(spark, medium_data, data, out):
    params = {"boosted_trees": SMALL_FOREST_PARAMS, "random_forest": {"trees": 1}}
    predictions_df = lifecycle.retrain_release_and_score(
        spark, medium_data, out.path, model_types=list(params), params=params
    )
    release_metadata = (
        predictions_df.select("model_type", "stage", "f1_scores", "registered_models")
        .distinct()
        .collect()
    )
    initial_model_count = len(read_records(medium_data, "model_versions"))
    assert release_metadata == [
        (
            "boosted_trees",
            "production",
            [pytest.approx(0.8, abs=0.05), None],
            initial_model_count + 1,
        )
    ]
    assert collect_as_dict(
        predictions_df.selectExpr(
            "held_back", "probability is null as bare"
        ).distinct(),
        "held_back",
        "bare",
    ) == {
        True: True,
        False: False,
    }
    assert sorted(column(predictions_df, "request_id")) == sorted(
        {row["request_id"] for row in read_records(medium_data, "scoring_requests")}
    )

    latest_model = registry.list_models(
        spark, medium_data, out.path, stage="production"
    ).first()
    assert latest_model.model_name == MODEL_NAME
    assert (
        registry.registry_statistics(spark, medium_data, out.path).first().model_count
        == initial_model_count + 1
    )
    health_by_model = collect_as_dict(
        registry.check_production_models(spark, data, out.path), "model_id", "verdict"
    )
    assert health_by_model[latest_model.model_id] == "healthy"
    assert column(
        experiments.promote_best_run(spark, data, out.path), "model_type"
    ) == ["boosted_trees"]
    routed_df = inference.score_routed_requests(spark, medium_data, out.path).filter(
        f"model_id = '{latest_model.model_id}'"
    )
    matched_df = routed_df.join(predictions_df, ["request_id", "probability"])
    assert (
        matched_df.count()
        == routed_df.join(predictions_df.filter("not held_back"), "request_id").count()
        > 0
    )

    drift.monitor_data_drift(spark, medium_data, out.path, checked_at=at(days=90))
    alerts.dispatch_alerts(spark, data, out.path)
    (queued_alert,) = (
        (out / "outbox")
        .table("email")
        .read()
        .filter("alert_source = 'data_drift_monitor'")
        .collect()
    )
    assert column(
        alerts.list_open_alerts(spark, data, out.path, severities=None), "alert_id"
    ) == [queued_alert.alert_id]
    append_records(data, "alert_log", [])
    append_records(
        data,
        "alert_resolutions",
        [
            {
                "resolution_id": 1,
                "alert_id": queued_alert.alert_id,
                "resolved_at": at(days=91),
            }
        ],
    )
    alerts.merge_alert_resolutions(spark, data, out.path)
    assert alerts.list_open_alerts(spark, out.path, out.path, severities=None).isEmpty()

    assert column(drift.clear_drift_history(spark, out.path), "checked_at") == [
        at(days=90)
    ]
    assert (
        drift.read_drift_history(spark, data, out.path).isEmpty()
        and out.table("drift_report").read().count() == 19
    )


def test_skips_scoring_when_best_model_is_below_threshold(spark, small_data):
    settings = {
        "model_types": ["logistic_regression"],
        "floors": MetricThresholds(accuracy=1),
    }
    predictions_df = lifecycle.retrain_release_and_score(spark, small_data, **settings)
    assert predictions_df.select(
        "stage", "probability", "prediction"
    ).distinct().collect() == [("staging", None, None)]


def test_serves_all_model_types_and_isolates_corrupt_artifact_failures(
    spark, small_data, data, out
):
    extra_versions = [
        version("odd", "production", model_type="rules", weights=weights(intercept=1.0))
    ]
    append_records(data, "subscribers", read_records(small_data, "subscribers"))
    append_records(
        data,
        "model_versions",
        [
            *(version(kind, "archived", model_type=kind) for kind in MODEL_KINDS),
            *extra_versions,
        ],
    )
    requests = [
        request(n, model_id=name, contract="unseen")
        for n, name in enumerate([*MODEL_KINDS, "SVM", None])
    ]
    append_records(data, "scoring_requests", requests * 2)
    params = dict.fromkeys(
        ["boosted_trees", "leafwise_boosting", "random_forest"], {"n_estimators": 2}
    )

    responses_df = lifecycle.serve_saved_models(spark, data, out.path, params=params)
    responses = {row.model_id: row for row in responses_df.collect()}
    expected_outcomes = dict.fromkeys(MODEL_KINDS, "scored") | {
        "SVM": "not_found",
        "odd": "no_artifact",
    }
    assert {name: row.outcome for name, row in responses.items()} == expected_outcomes
    assert all(
        (row.probability is None) == (row.outcome != "scored")
        for row in responses.values()
    )
    assert (
        responses["svm"].probability == responses["svm"].prediction
        and responses["SVM"].model_type is None
    )

    store = ModelStore(out)
    # Simulate a corrupt model artifact.
    Path(
        collect_as_dict(store.registry.read(), "model_id", "artifact_uri")["svm"],
        "model",
        "000002.json",
    ).write_text("{")
    rerun_df = lifecycle.serve_saved_models(spark, data, out.path)
    assert sorted(rerun_df.select("model_id", "outcome").collect()) == sorted(
        (expected_outcomes | {"svm": "no_artifact"}).items()
    )
    assert store.runs.read().count() == len(MODEL_KINDS)
    store.move("svm", "staging")
    assert column(
        inference.smoke_test_staged_model(spark, data, out.path), "passed"
    ) == [False]
    store.move("svm", "production")
    assert (
        collect_as_dict(
            registry.check_production_models(spark, data, out.path),
            "model_id",
            "artifact",
        )["svm"]
        == "broken"
    )


def test_appending_to_batch_does_not_duplicate_alerts_or_notifications(
    spark, data, out
):
    append_records(data, "subscribers", [make_customer()] * 30)
    drifted_features = {"gender": "x", "partner": "x", "contract": "x"}
    for day in (0, 9):
        requests = [
            request(10 * day + i, requested_at=at(days=day), **drifted_features)
            for i in range(9)
        ]
        append_records(data, "scoring_requests", requests)
        false_positive = {"model_id": "m", "batch_id": 7, "predicted": 1, "actual": 0}
        append_records(
            data,
            "prediction_log",
            [{"prediction_id": day, "scored_at": at(days=day), **false_positive}],
        )
        decisions_df = monitoring.monitor_and_dispatch_alerts(spark, data, out.path)

    rate_limited = [
        (metric, "rate_limited")
        for metric in ("f1_score", "precision_score", "recall_score")
    ]
    assert sorted(decisions_df.select("metric", "outcome").collect()) == [
        ("*", "sent"),
        ("accuracy", "sent"),
        *rate_limited,
    ]
    assert (
        MonitoringStore(out).alerts.read().count(),
        (out / "outbox").table("email").read().count(),
    ) == (5, 2)
    assert (
        collect_as_dict(out.table("alert_statistics").read(), "member", "active")[
            "HIGH"
        ]
        == 5
    )
    assert column(out.table("batch_snapshots").read(), "data_size") == [2]


def test_output_table_can_be_read_as_input(spark, small_data, out):
    requests_df = read_table(spark, small_data, "scoring_requests")
    out.table("scoring_requests").replace(
        requests_df.select(*reversed(requests_df.columns))
    )
    assert (
        read_table(spark, out.path, "scoring_requests").exceptAll(requests_df).isEmpty()
    )
