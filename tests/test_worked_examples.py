"""Tests with hand-computed expected results, covering ties, empty groups and boundary values."""

import json
import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from modelwatch.config import DriftRules
from modelwatch.plans import (
    alerts,
    drift,
    evaluation,
    experiments,
    monitoring,
    quality,
    registry,
    releases,
)
from modelwatch.schemas import CATEGORICAL_FEATURES, METRICS
from tests.support import (
    make_alert,
    assert_same_rows,
    at,
    make_customer,
    append_records,
    collect_as_dict,
    request,
    version,
    weights,
)


def prediction(prediction_id, actual, predicted, probability, **overrides):
    defaults = {
        "prediction_id": prediction_id,
        "model_id": "m",
        "batch_id": 1,
        "scored_at": at(),
    }
    return {
        **defaults,
        "actual": actual,
        "predicted": predicted,
        "probability": probability,
        **overrides,
    }


@pytest.fixture
def logged(data):
    """Log two positives and three negatives (one of each tied at 0.6), plus a duplicate and an unlabelled row."""
    rows = [
        (1, 1, 0.9),
        (1, 1, 0.6),
        (0, 1, 0.6),
        (0, 0, 0.2),
        (0, 0, 0.2),
        (None, 0, 0.1),
    ]
    predictions = [prediction(n, *row) for n, row in enumerate(rows)]
    append_records(data, "prediction_log", predictions + predictions[:1])
    return data


def test_confusion_matrix_includes_zero_count_cells(spark, logged):
    matrix_df = evaluation.confusion_matrix(spark, logged).select(
        "actual", "predicted", "row_count"
    )
    assert sorted(matrix_df.collect()) == [(0, 0, 2), (0, 1, 1), (1, 0, 0), (1, 1, 2)]


def test_tied_scores_share_one_threshold_in_roc_and_pr_curves(
    spark, logged, either_path
):
    assert_same_rows(
        evaluation.roc_curve(spark, logged).collect(),
        [
            ("m", 0.9, 1, 0, 0.5, 0.0),
            ("m", 0.6, 2, 1, 1.0, 1 / 3),
            ("m", 0.2, 2, 3, 1.0, 1.0),
        ],
    )
    append_records(
        logged, "prediction_log", [prediction(9, 0, 0, 0.5, model_id="calm")]
    )
    assert evaluation.roc_curve(spark, logged).filter(
        "model_id = 'calm'"
    ).collect() == [("calm", 0.5, 0, 1, None, 1.0)]
    assert_same_rows(
        evaluation.precision_recall_curve(spark, logged).collect(),
        [("m", 0.9, 1, 1.0, 0.5), ("m", 0.6, 3, 2 / 3, 1.0), ("m", 0.2, 5, 0.4, 1.0)],
    )


def test_classification_report(spark, logged):
    assert_same_rows(
        evaluation.classification_report(spark, logged).drop("model_id").collect(),
        [
            ("0", 1.0, 2 / 3, 0.8, 3),
            ("1", 2 / 3, 1.0, 0.8, 2),
            ("accuracy", 0.8, 0.8, 0.8, 5),
            ("macro avg", 5 / 6, 5 / 6, 0.8, 5),
            ("weighted avg", 13 / 15, 0.8, 0.8, 5),
        ],
    )


def test_empty_class_has_null_auc_and_is_excluded_from_averages(spark, data):
    rows = [(0, [0.8, 0.1, 0.1]), (0, [0.4, 0.3, math.nan]), (1, [0.4, 0.5])]
    predictions = [
        prediction(n, actual, 0, None, class_scores=scores)
        for n, (actual, scores) in enumerate(rows)
    ]
    append_records(data, "prediction_log", predictions)
    per_class = [(0, 2, 1, 0.75), (1, 1, 2, 1.0), (2, 0, 1, None)]
    assert_same_rows(
        evaluation.roc_auc_one_vs_rest(spark, data).collect(),
        [("m", *row, 0.875, 2.5 / 3) for row in per_class],
    )


def test_segment_metrics_deduplicate_customers_by_min_contract(spark, data):
    append_records(
        data, "subscribers", [make_customer(contract=name) for name in ("b", "B", None)]
    )
    rows = [(1, 1, 1), (1, 0, 1), (2, 0, 0), (None, 0, 0)]
    append_records(
        data,
        "prediction_log",
        [
            prediction(n, *row, None, customer_id=customer_id)
            for n, (customer_id, *row) in enumerate(rows)
        ],
    )
    assert_same_rows(
        evaluation.metrics_by_segment(spark, data).collect(),
        [("m", "B", 2, 0.5, 1 / 3, 1.0, 0.5), ("m", "unknown", 2, 1.0, 1.0, 0.0, 0.0)],
    )


def test_rollback_selects_latest_other_model_in_same_stage(spark, data):
    metadata = {
        "staging/x": {"model_id": "a", "registered_at": "2025-02"},
        "staging/y": {"model_id": "b", "registered_at": "2025-02"},
        "staging/z": {"model_id": "c"},
        "production/x": {"model_id": "a"},
        "archived/x": {"model_id": "d", "registered_at": "2026"},
    }
    files = (
        {
            "file_path": f"models/{path}/metadata.json",
            "json_text": json.dumps(metadata[path]),
        }
        for path in metadata
    )
    append_records(data, "model_files", files)
    assert sorted(releases.rollback_candidates(spark, data).collect()) == [
        ("production", "a", None),
        ("staging", "a", "b"),
        ("staging", "b", "a"),
        ("staging", "c", "a"),
    ]
    status = {
        row.model_id: row[1:]
        for row in releases.model_deployment_status(spark, data).collect()
    }
    assert [status[name] for name in "adx"] == [
        (True, True, None),
        (False, False, None),
        (False, False, "staging"),
    ]


def test_wasserstein_equals_mean_absolute_difference_of_sorted_samples(
    spark, data, either_path
):
    rng = np.random.default_rng(0)
    reference = np.sort(rng.integers(0, 25, 60))
    monthly_samples = {
        3: np.sort(rng.integers(-5, 40, 20)),
        4: reference,
        5: reference + 100,
        6: reference - 100,
        7: np.array([12]),
    }
    append_records(
        data,
        "subscribers",
        [make_customer(tenure=int(value), total_charges="n/a") for value in reference],
    )
    for month, values in monthly_samples.items():
        common_fields = {
            "requested_at": at().replace(month=month),
            "monthly_charges": math.nan,
        }
        requests = [
            request(100 * month + n, tenure=int(value), **common_fields)
            for n, value in enumerate(values)
        ]
        append_records(data, "scoring_requests", requests)

    results = {
        (row.month_start.month, row.feature): row[2:]
        for row in drift.drift_wasserstein(spark, data).collect()
    }
    for month, values in monthly_samples.items():
        distance = np.abs(reference - values.repeat(60 // len(values))).mean()
        assert results[month, "tenure"] == (
            60,
            len(values),
            pytest.approx(distance, abs=0, rel=1e-12),
        )
        assert results[month, "monthly_charges"] == (60, 0, None)
        assert results[month, "total_charges"] == (0, len(values), None)


def test_psi_detects_shifted_and_unseen_categories(spark, data):
    append_records(
        data, "subscribers", [make_customer(gender=gender) for gender in "FFMM"]
    )
    append_records(
        data,
        "scoring_requests",
        [request(n, gender=gender, partner="new") for n, gender in enumerate("FFFM")],
    )
    results = {row.feature: row for row in drift.drift_psi(spark, data).collect()}
    assert results["gender"] == (
        date(2025, 3, 1),
        "gender",
        pytest.approx(0.25 * math.log(3)),
        "significant",
    )
    assert results["partner"].psi == pytest.approx(2 * 0.9999 * math.log(10_000))
    assert results["contract"][2:] == results["tenure"][2:] == (0, "stable")


def test_target_and_prediction_drift_windows_split_at_march_first(spark, data):
    cutoff = datetime(2025, 3, 1)
    timestamps = [cutoff - timedelta(microseconds=1)] * 2 + [cutoff] * 2
    append_records(
        data,
        "prediction_log",
        [
            prediction(n, n // 2, 0, None, scored_at=ts)
            for n, ts in enumerate(timestamps)
        ],
    )
    assert_same_rows(
        drift.drift_target_and_prediction(spark, data).collect(),
        [
            ("m", "actual", 2, 2, 4.0, math.erfc(math.sqrt(2)), True),
            ("m", "predicted", 2, 2, 0.0, 1.0, False),
        ],
    )


def test_drift_history_retains_latest_batches_and_restarts_from_last_batch(
    spark, data, out
):
    append_records(data, "subscribers", [make_customer()] * 30)
    batches = {
        9: {"requested_at": at(days=-1)},
        1: {},
        2: {"gender": "x"},
        3: dict.fromkeys(CATEGORICAL_FEATURES[:3], "x"),
    }
    append_records(
        data,
        "scoring_requests",
        [
            request(batch_id, batch_id=batch_id, **overrides)
            for batch_id, overrides in batches.items()
        ],
    )
    history_df = drift.read_and_clear_drift_history(
        spark, data, out.path, rules=DriftRules(history_length=3), recent=1
    )
    last_batch = (3, ["dependents", "gender", "partner"], "MEDIUM")
    assert sorted(history_df.drop("checked_at", "drift_share").collect()) == [
        ("after_clear", 1, *last_batch),
        ("kept", 1, 1, [], "NONE"),
        ("kept", 2, 2, ["gender"], "NONE"),
        ("kept", 3, *last_batch),
        ("recent", 1, *last_batch),
    ]
    assert out.table("batch_drift_reports").read().count() == 4


def test_load_monitoring_store_counts_distinct_keys_per_day(spark, data):
    append_records(
        data,
        "alert_log",
        [
            make_alert(5),
            make_alert(5),
            make_alert(7),
            make_alert(9, at(microseconds=-1)),
        ],
    )
    append_records(
        data,
        "metric_snapshots",
        [{"snapshot_id": 1, "model_id": "m", "logged_at": at()}],
    )
    assert sorted(alerts.load_monitoring_store(spark, data).collect()) == [
        ("alerts", date(2025, 3, 2), 1, 9, 9),
        ("alerts", date(2025, 3, 3), 2, 5, 7),
        ("performance_metrics", date(2025, 3, 3), 1, 1, 1),
    ]


def test_tied_runs_resolve_to_latest_and_duplicate_params_to_last_value(spark, data):
    runs = {
        "a": (0, 0.8, 0.9),
        "b": (1, 0.8, math.nan),
        "c": (1, 0.8, 0.7),
        "d": (2, math.inf, 1.0),
    }
    for run_id, (day, f1, accuracy) in runs.items():
        run = {"run_id": run_id, "experiment_name": "e", "started_at": at(days=day)}
        append_records(
            data,
            "tracking_runs",
            [run | {"metrics": {"f1_score": f1, "accuracy": accuracy}}],
        )
    assert experiments.compare_experiments(spark, data).collect() == [
        ("e", 4, "b", 0.8, 0.0)
    ]

    params = [
        {"param": "C", "setting": "1"},
        {"param": "C", "setting": "None"},
        {"param": "Gamma", "setting": "2"},
    ]
    trials = enumerate([("pair", "COMPLETE"), ("pair", "FAIL"), ("single", "COMPLETE")])
    fields = ("trial_id", "study_name", "trial_state", "score", "params")
    append_records(
        data,
        "tuning_trials",
        [dict(zip(fields, (n, *trial, 0.5, params))) for n, trial in trials],
    )
    params_df = experiments.trial_parameter_table(spark, data).select(
        "trial_id", "inverse_strength", "gamma"
    )
    assert params_df.collect() == [(0, "None", None)]


def test_metric_trends_use_last_ten_finite_values(spark, data):
    series = {
        "long": [0.9, 0.5, *[0.6] * 9, math.nan],
        "level": [0.7, 0.7],
        "single": [0.7],
    }
    rows = [
        {"model_id": name, "logged_at": at(), "accuracy": value}
        for name in series
        for value in series[name]
    ]
    append_records(
        data,
        "metric_snapshots",
        [row | {"snapshot_id": n} for n, row in enumerate(rows)],
    )
    assert_same_rows(
        monitoring.metric_trends(spark, data)
        .select("model_id", "delta", "trend")
        .collect(),
        [
            ("long", 0.1, "increasing"),
            ("level", 0.0, "decreasing"),
            ("single", None, "insufficient"),
        ],
    )


def test_incremental_monitoring_uses_stored_baseline(spark, logged, out):
    monitoring.monitor_model_performance(spark, logged, out.path)
    append_records(
        logged,
        "prediction_log",
        [prediction(10 + n, n, 1, None, scored_at=at(days=1)) for n in range(2)],
    )
    report_df = monitoring.monitor_model_performance(
        spark, logged, out.path, since=at(days=1, hours=5)
    )
    assert report_df.filter("metric = 'accuracy'").collect() == [
        ("m", date(2025, 3, 4), "accuracy", 2, 0.5, True, 0.8, True)
    ]


def test_batch_with_fifty_percent_predicted_churn_is_critical(spark, logged):
    (batch,) = monitoring.prediction_batch_alerts(spark, logged).collect()
    assert batch == ("m", 1, 6, 3, 0.5, "critical", 0.5, False)


def test_alert_statistics_include_window_start_and_zero_counts(spark, data):
    timestamps = [
        at(),
        at(hours=-24),
        at(hours=-24, microseconds=-1),
        at(days=-7),
        at(days=-8),
    ]
    alert_records = [
        make_alert(n, ts, severity="LOW" if n else "HIGH")
        for n, ts in enumerate(timestamps)
    ]
    append_records(data, "alert_log", alert_records + alert_records[:1])
    resolutions = [
        {"resolution_id": n, "alert_id": alert_id, "resolved_at": at()}
        for n, alert_id in enumerate([1, 1, 99])
    ]
    append_records(data, "alert_resolutions", resolutions)
    stats = {
        row.member: row[2:] for row in alerts.alert_statistics(spark, data).collect()
    }
    assert stats["all"] == stats["SYSTEM_ERROR"] == (5, 4, 1, 2, 4)
    assert (stats["LOW"], stats["CRITICAL"], len(stats)) == (
        (4, 3, 1, 1, 3),
        (0, 0, 0, 0, 0),
        10,
    )
    assert collect_as_dict(
        alerts.recent_alert_summary(spark, data), "member", "latest_ids"
    ) == {
        "all": [0, 1],
        "SYSTEM_ERROR": [0, 1],
        "HIGH": [0],
        "LOW": [1],
    }


def test_promotes_challenger_at_exactly_two_percent_improvement(spark, data):
    scores = {
        "at": (0.816, 0.8),
        "below": (0.8159, 0.8),
        "zero": (0.5, 0.0),
        "unmeasured": (math.nan, 0.8),
    }
    versions = [
        version(f"{name}_{stage}", stage, model_name=name, metrics={"f1_score": score})
        for name in scores
        for stage, score in zip(("staging", "production"), scores[name])
    ]
    append_records(
        data, "model_versions", [*versions, {**versions[0], "model_id": "at_tied"}]
    )
    candidates_df = registry.auto_promotion_candidates(spark, data)
    assert collect_as_dict(candidates_df, "challenger_id", "decision") == {
        "at_tied": "promote",
        "below_staging": "keep",
        "zero_staging": "no_baseline",
    }
    latest_df = registry.latest_model_per_stage(spark, data).filter("model_name = 'at'")
    assert collect_as_dict(latest_df, "model_id", "versions") == {
        "at_tied": 2,
        "at_production": 1,
    }
    counts = collect_as_dict(
        registry.registry_statistics(spark, data), "member", "model_count"
    )
    assert (counts["all"], counts["staging"], counts["at"], "archived" in counts) == (
        9,
        5,
        3,
        False,
    )


def test_production_check_distinguishes_unfit_from_unverified_models(spark, data):
    threshold_metrics = dict(zip(METRICS, (0.75, 0.7, 0.7, 0.7, 0.8)))
    valid_weights = weights(intercept=1.0)
    cases = {
        "sound": {"weights": valid_weights},
        "trees": {"model_type": "boosted_trees"},
        "nan": {"weights": weights(intercept=1.0, tenure=math.nan)},
        "no_terms": {"weights": []},
        "odd_feature": {
            "weights": valid_weights,
            "feature_columns": ["tenure", "shoe_size"],
        },
        "weak_trees": {"metrics": threshold_metrics | {"roc_auc": 0.79}},
    }
    versions = [
        version(name, "production", metrics=threshold_metrics) | overrides
        for name, overrides in cases.items()
    ]
    append_records(data, "model_versions", versions)
    verdicts = collect_as_dict(
        registry.check_production_models(spark, data), "model_id", "verdict"
    )
    assert verdicts == dict.fromkeys(cases, "unfit") | {
        "sound": "healthy",
        "trees": "unverified",
    }


def test_running_best_uses_completed_trials_and_requires_strict_improvement(
    spark, data
):
    trials = [
        ("COMPLETE", 0.5),
        ("PRUNED", 0.9),
        ("COMPLETE", 0.7),
        ("COMPLETE", math.nan),
        ("COMPLETE", 0.7),
    ]
    fields = ("trial_id", "trial_number", "study_name", "trial_state", "score")
    append_records(
        data,
        "tuning_trials",
        [
            dict(zip(fields, (n, n, "churn_a", *trial)))
            for n, trial in enumerate(trials)
        ],
    )
    history_df = experiments.trial_running_best(spark, data).select(
        "trial_number", "best_so_far", "improved"
    )
    assert sorted(history_df.collect()) == [
        (0, 0.5, True),
        (2, 0.7, True),
        (4, 0.7, False),
    ]
    assert_same_rows(
        experiments.compare_studies(spark, data).collect(),
        [("churn_a", 5, 3, 0.7, 2, 1.9 / 3, math.sqrt(0.08) / 3, 1)],
    )


def test_integrity_checks_count_affected_rows(spark, data):
    genders = [
        "Male",
        "Male",
        " male",
        "MALE",
        "Female",
        "female",
        "N/A ",
        "",
        None,
        "MÄLE",
        "mäle",
    ]
    rows = [
        make_customer(customer_id=n, tenure=n, gender=gender)
        for n, gender in enumerate(genders)
    ]
    rows += [
        rows[0],
        rows[1] | {"churn": "Yes"},
        *(rows[8] | {"customer_id": None, "churn": c} for c in ("Yes", None)),
    ]
    append_records(data, "subscribers", rows)
    checks_df = quality.check_data_integrity(spark, data)
    assert checks_df.count() == 35 and sorted(
        checks_df.filter("not passed").drop("passed").collect()
    ) == [
        ("conflicting_labels", "churn", 4, 4 / 15),
        ("disguised_missing", "gender", 2, 2 / 15),
        ("shared_ids", "customer_id", 2, 2 / 15),
        ("spelling_variants", "gender", 3, 3 / 15),
    ]
