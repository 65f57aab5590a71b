"""Tests for drift and performance monitoring and the results persisted to the monitoring store."""

from unittest.mock import Mock

import numpy as np
import pytest

from modelwatch.config import DriftRules, PerformanceRules
from modelwatch.operators import drift, performance
from modelwatch.operators.statistics import ColumnSummary
from modelwatch.plans.drift import (
    check_split_drift,
    monitor_data_drift,
    read_and_clear_drift_history,
)
from modelwatch.plans.monitoring import monitor_model_performance, monitoring_cycle
from modelwatch.runtime import records_to_dataframe
from modelwatch.sources.monitoring_store import MonitoringStore
from tests.support import (
    make_alert,
    assert_same_rows,
    at,
    column,
    make_customer,
    append_records,
    collect_as_dict,
    request,
)


def sample(spark, **columns):
    records = (dict(zip(columns, values)) for values in zip(*columns.values()))
    types = {name: "string" if name == "kind" else "double" for name in columns}
    return records_to_dataframe(
        spark, records, ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    )


def test_drift_statistics_for_identical_disjoint_and_empty_samples(spark, either_path):
    reference_df = sample(spark, same=[1, 2, 3], moved=[1, 2, 3], gone=[1, 2, 3])
    current_df = sample(spark, same=[3, 1, 2], moved=[11, 12, 13], gone=[None] * 3)
    paired_df = drift.pair(
        *(drift.feature_counts(df, df.columns) for df in (reference_df, current_df))
    )
    actual = (
        drift.compare_samples(paired_df, ["feature"])
        .select("feature", "ks", "wasserstein", "chi2", "psi")
        .collect()
    )
    psi = 6 * (1 / 3 - 1e-4) * np.log(1e4 / 3)
    assert_same_rows(
        actual,
        [
            ("same", 0.0, 0.0, 0.0, 0.0),
            ("moved", 1.0, 10.0, 6.0, psi),
            ("gone", *[None] * 4),
        ],
    )


def test_flags_only_shifted_features_and_respects_method_override(spark):
    rng = np.random.default_rng(0)
    steady = np.linspace(0, 1, 400)
    levels = [0, 1] * 200
    reference_df = sample(
        spark,
        steady=steady,
        shifted=rng.normal(0, 1, 400),
        level=levels,
        kind=["a", "b"] * 200,
    )
    current_df = sample(
        spark,
        steady=steady,
        shifted=rng.normal(2, 1.5, 400),
        level=levels,
        kind=["a", "new"] * 200,
    )

    drift_df = drift.check_feature_drift(
        reference_df, current_df, reference_df.columns, DriftRules()
    )
    assert collect_as_dict(drift_df, "feature", "drifted") == {
        "steady": False,
        "shifted": True,
        "level": False,
        "kind": True,
    }
    assert sorted(column(drift_df.filter("method = 'ks'"), "feature")) == [
        "shifted",
        "steady",
    ]
    for method, expected_count in (("ks", 3), ("chi2", 0)):
        override_df = drift.check_feature_drift(
            reference_df, current_df, reference_df.columns, DriftRules(method=method)
        )
        assert override_df.filter("method = 'ks'").count() == expected_count


def test_grouped_drift_check_matches_individual_checks(spark, either_path):
    rng = np.random.default_rng(1)
    reference_df = sample(
        spark, x=rng.integers(5, 40, 300), kind=rng.choice(list("abcd"), 300)
    )
    current_df = sample(
        spark,
        group=[0] + [1] * 5 + [2] * 84,
        x=rng.integers(0, 50, 90),
        kind=rng.choice(list("cde"), 90),
    )
    rules = DriftRules(continuous=["x"])
    features = reference_df.columns
    drift_df = drift.check_groups(
        drift.feature_counts(reference_df, features),
        current_df,
        ["group"],
        features,
        ["x"],
        0.05,
    )
    expected = [
        (float(group), row.feature, row.statistic, row.p_value)
        for group in range(3)
        for row in drift.check_feature_drift(
            reference_df, current_df.filter(f"group = {group}"), features, rules
        ).collect()
    ]
    assert_same_rows(
        drift_df.select("group", "feature", "statistic", "p_value").collect(), expected
    )


def test_presorted_reference_ranks_values_below_within_and_above_its_range(
    spark, either_path
):
    ref_values = np.array([2, 2, 4, 6, 8, 8, 8, 10, 12, 14])
    counts_df = drift.feature_counts(
        sample(spark, x=ref_values, unknown=[None] * 10), ["x", "unknown"]
    )
    pages_df = drift.sorted_pages(counts_df, ["x", "unknown"], page_values=3)
    assert sorted(column(pages_df.select("page.number"), "number")) == [2, 8, 14]

    current_df = sample(spark, group=range(16), x=range(16), unknown=range(16))
    drift_df = drift.check_groups(
        counts_df.limit(0),
        current_df,
        ["group"],
        ["x", "unknown"],
        ["x", "unknown"],
        0.05,
        pages_df,
    )
    expected = {
        value: max(np.mean(ref_values < value), np.mean(ref_values > value))
        for value in range(16)
    }
    assert collect_as_dict(
        drift_df.filter("statistic is not null"), "group", "statistic"
    ) == pytest.approx(expected)


def test_rank_lookup_covers_every_position_in_full_page(spark):
    ref_values = np.repeat(np.arange(1, 600, 2), np.arange(300) % 3 + 1)
    counts_df = drift.feature_counts(sample(spark, x=ref_values), ["x"])
    current_df = sample(spark, group=range(601), x=range(601))
    drift_df = drift.check_groups(counts_df, current_df, ["group"], ["x"], ["x"], 0.05)
    expected = {
        value: max(np.mean(ref_values < value), np.mean(ref_values > value))
        for value in range(601)
    }
    assert collect_as_dict(drift_df, "group", "statistic") == pytest.approx(expected)


def test_page_size_grows_when_page_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(drift, "_MOST_PAGES", 8)
    ref_values = np.arange(1, 200, 2)
    counts_df = drift.feature_counts(sample(spark, x=ref_values), ["x"])
    current_df = sample(spark, group=range(201), x=range(201))
    pages_df = drift.sorted_pages(counts_df, ["x"], page_values=2)
    assert pages_df.count() == 8

    drift_df = drift.check_groups(
        counts_df, current_df, ["group"], ["x"], ["x"], 0.05, pages_df
    )
    expected = {
        value: max(np.mean(ref_values < value), np.mean(ref_values > value))
        for value in range(201)
    }
    assert collect_as_dict(drift_df, "group", "statistic") == pytest.approx(expected)


def test_clearing_drift_history_reuses_sorted_reference(spark, data, monkeypatch):
    append_records(data, "subscribers", [make_customer(tenure=i) for i in range(30)])
    append_records(data, "scoring_requests", [request(i, tenure=90) for i in range(9)])
    monkeypatch.setattr(
        drift, "sorted_pages", sort_spy := Mock(wraps=drift.sorted_pages)
    )
    actual = collect_as_dict(
        read_and_clear_drift_history(spark, data), "reading", "drifted_features"
    )
    assert (
        actual == dict.fromkeys(["kept", "recent", "after_clear"], ["tenure"])
        and sort_spy.call_count == 1
    )


def test_mean_shift_thresholds(spark):
    reference_stats = {
        "x": ColumnSummary(2, 0, 0.0, 0.5**0.5, -1, 1),
        "flat": ColumnSummary(2, 0, 0.0, 0.0, 0, 0),
    }
    current_df = sample(spark, batch=[1, 2, 3], x=[2.0, 2.5, -3.0], flat=[9] * 3)
    shifts_df = drift.mean_shifts(reference_stats, current_df, ["batch"], DriftRules())
    assert collect_as_dict(shifts_df.filter("feature = 'x'"), "batch", "severity") == {
        1: "none",
        2: "warning",
        3: "critical",
    }
    assert set(column(shifts_df.filter("feature = 'flat'"), "score")) == {None}


def test_flags_degradation_only_when_drop_exceeds_threshold(spark):
    series = {
        "exact": [0.8, 0.76],
        "beyond": [0.8, 0.7599],
        "zero": [0.0, 0.0],
        "old_peak": [9.0, *[0.9] * 5],
    }
    records = (
        {
            "model_id": model_id,
            "metric": "accuracy",
            "step": step - len(values),
            "reading": value,
        }
        for model_id, values in series.items()
        for step, value in enumerate(values)
    )
    metrics_df = records_to_dataframe(
        spark, records, "model_id string, metric string, step int, reading double"
    )
    latest_df = performance.flag_readings(
        metrics_df, ["step"], PerformanceRules()
    ).filter("step = -1")
    assert column(latest_df.filter("degraded"), "model_id") == ["beyond"]


def test_drift_monitoring_trims_history_and_raises_alerts(spark, data, out):
    drifted_values = {"gender": "other", "partner": "Yes", "tenure": 70}
    append_records(data, "subscribers", [make_customer()] * 20)
    append_records(
        data,
        "scoring_requests",
        (request(i, **drifted_values, contract=None) for i in range(20)),
    )
    for hour in (0, 1, 2, 2):
        drift_df = monitor_data_drift(
            spark,
            data,
            out.path,
            rules=DriftRules(history_length=2),
            checked_at=at(hours=hour),
        )

    store = MonitoringStore(out)
    assert set(column(drift_df, "severity")) == {"MEDIUM"}
    assert column(store.latest_drift_reports(), "checked_at") == [
        at(hours=2),
        at(hours=1),
    ]
    assert (
        column(store.alerts.read(), "message")
        == ["Drifted features: gender, partner, tenure"] * 3
    )
    assert (
        collect_as_dict(out.table("drift_report").read(), "feature", "current_missing")[
            "contract"
        ]
        == 20
    )
    store.clear_drift_reports()
    assert store.latest_drift_reports().isEmpty()


def test_split_report_includes_train_and_test_statistics(spark, data, out):
    append_records(
        data,
        "subscribers",
        (make_customer(customer_id=i or None, tenure=i) for i in range(4)),
    )
    check_split_drift(spark, data, out.path, is_test="customer_id > 2")
    report = out.document("split_report").read()
    row_counts = {entry["split"]: entry["row_count"] for entry in report["columns"]}
    means = {entry["column_name"]: entry["mean"] for entry in report["statistics"]}
    assert row_counts == {"train": 3, "test": 1} and (
        means["train_tenure"],
        means["test_tenure"],
    ) == (1, 3)


def test_performance_monitoring_is_idempotent(spark, data, out):
    common_fields = {"model_id": "m", "batch_id": 1, "actual": 1}
    predictions = (
        {
            "prediction_id": day,
            "scored_at": at(days=day),
            "predicted": 1 - day,
            **common_fields,
        }
        for day in (0, 1)
    )
    append_records(data, "prediction_log", predictions)
    for _ in range(2):
        monitor_model_performance(spark, data, out.path)

    store = MonitoringStore(out)
    assert sorted(store.metrics.read().select("logged_at", "accuracy").collect()) == [
        (at(), 1),
        (at(days=1), 0),
    ]
    assert (
        sorted(column(store.alerts.read(), "severity")) == ["HIGH"] * 4 + ["MEDIUM"] * 4
    )
    assert out.table("performance_report").read().count() == 8


def test_monitoring_cycle_continues_after_drift_check_failure(spark, data, out):
    append_records(data, "alert_log", [make_alert(1), make_alert(1), make_alert(2)])
    append_records(
        data,
        "alert_resolutions",
        [{"resolution_id": 1, "alert_id": 2, "resolved_at": at()}],
    )
    snapshots = (
        {"snapshot_id": n, "model_id": "m", "logged_at": at(), "accuracy": n / 10}
        for n in (1, 2)
    )
    append_records(data, "metric_snapshots", snapshots)

    status_df = monitoring_cycle(
        spark, data, out.path, passes=2, interval_minutes=0.001
    )

    assert status_df.collect() == [(None, None, 2, 1, 1, 0)]
    assert out.document("monitoring_status").edition() == 2
    assert "subscribers" in out.document("monitoring_status").read()["drift_error"]
