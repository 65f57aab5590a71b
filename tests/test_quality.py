"""Tests for validation rule boundaries and data quality job outputs."""

import pytest

from modelwatch.config import ValidationRules
from modelwatch.operators.validation import validate
from modelwatch.plans import profiles, quality
from modelwatch.runtime import records_to_dataframe
from modelwatch.schemas import TABLE_SCHEMAS
from tests.support import (
    at,
    column,
    make_customer,
    append_records,
    collect_as_dict,
    request,
)


def get_finding_severities(df, rules=ValidationRules()):
    return {
        (finding.rule, finding.column_name): finding.severity
        for finding in validate(df, rules)
    }


def customers(spark, records):
    return records_to_dataframe(spark, records, TABLE_SCHEMAS["subscribers"])


@pytest.mark.parametrize(
    ("affected", "out_of_range", "imbalance"),
    [
        (0, "ok", "severe"),
        (5, "warning", "warning"),
        (6, "error", "warning"),
        (10, "error", "ok"),
    ],
)
def test_thresholds_are_exclusive(spark, affected, out_of_range, imbalance):
    overrides = {"tenure": 101, "churn": "Yes"}
    severities = get_finding_severities(
        customers(
            spark,
            (
                make_customer(customer_id=n, **(overrides if n < affected else {}))
                for n in range(100)
            ),
        )
    )
    assert (severities["range", "tenure"], severities["imbalance", "churn"]) == (
        out_of_range,
        imbalance,
    )
    assert severities["verdict", "*"] == ("error" if out_of_range == "error" else "ok")


@pytest.mark.parametrize(("highest", "expected"), [(70, "ok"), (71, "warning")])
def test_value_at_iqr_bound_is_not_an_outlier(spark, highest, expected):
    df = customers(
        spark, (make_customer(tenure=months) for months in (10, 20, 30, 40, highest))
    )
    assert get_finding_severities(df)["outliers", "tenure"] == expected


def test_validation_fails_fast_on_missing_column_and_warns_on_extra_column(spark):
    df = customers(spark, [make_customer()]).selectExpr("*", "1 as extra")
    assert get_finding_severities(df.drop("tenure")) == {
        ("missing_column", "tenure"): "error",
        ("unexpected_column", "extra"): "warning",
        ("verdict", "*"): "error",
    }
    assert (
        get_finding_severities(df.withColumn("tenure", df.extra > 0))[
            "column_type", "tenure"
        ]
        == "error"
    )
    severities = get_finding_severities(df)
    assert (severities["unexpected_column", "extra"], severities["verdict", "*"]) == (
        "warning",
        "ok",
    )


def test_rules_are_configurable_and_reported(spark, data, out):
    append_records(data, "subscribers", [make_customer(), make_customer()])
    quality.validate_dataset(
        spark, data, out.path, rules=ValidationRules(ranges={"tenure": (0, 5)})
    )
    status, errors, warnings, metrics = (
        out.document("validation_report", "txt").read_text().split("\n\n")
    )
    assert status == "Status: FAILED"
    assert (
        "range tenure: 100" in errors
        and "duplicates *: 1" in warnings
        and "missing gender: 0" in metrics
    )


def test_quarantines_entire_batch_on_validation_error(spark, data, out, either_path):
    valid = request(1, batch_id=1)
    incomplete = request(2, batch_id=2, gender=None)
    append_records(
        data,
        "scoring_requests",
        [
            valid,
            valid,
            incomplete,
            request(3, batch_id=3, tenure=999),
            request(4, batch_id=3),
        ],
    )
    verdicts_df = quality.gate_request_batches(spark, data, out.path)
    assert collect_as_dict(verdicts_df, "batch_id", "verdict") == {
        1: "ok",
        2: "warning",
        3: "error",
    }
    assert sorted(column(out.table("held_requests").read(), "request_id")) == [3, 4]
    assert sorted(column(out.table("requests_to_score").read(), "request_id")) == [1, 2]


def test_quality_report_counts_check_results(spark, data, out):
    append_records(data, "scoring_requests", [request(1, total_charges="1,204.10")] * 2)
    quality.quality_test_suite(spark, data, out.path)
    assert out.table("quality_report").read().collect() == [(1, 2, 3, 5)]


def test_feed_is_stale_only_when_age_exceeds_threshold(spark, data):
    delivery_times = {
        "on_time/a": at(),
        "late/a": at(microseconds=-1),
        "late/future": at(days=2),
    }
    append_records(
        data,
        "export_files",
        (
            {"file_path": path, "delivered_at": ts}
            for path, ts in delivery_times.items()
        ),
    )
    append_records(data, "prediction_log", [])
    freshness_df = quality.feed_freshness(spark, data, as_of=at(hours=24))
    assert collect_as_dict(freshness_df, "feed", "stale") == {
        "on_time": False,
        "late": True,
    }


def test_profile_reports_column_types_duplicates_and_nulls(spark, data, out):
    append_records(
        data,
        "subscribers",
        [
            make_customer(monthly_charges=float("nan")),
            make_customer(monthly_charges=None),
        ],
    )
    profiles.profile_columns(spark, data, out.path)
    profile = out.document("profile").read()
    assert profile["columns_per_type"] == {
        "bigint": 1,
        "string": 17,
        "int": 2,
        "double": 1,
    }
    assert (profile["duplicate_rows"], profile["null_cell_share"]) == (1, 1 / 21)
