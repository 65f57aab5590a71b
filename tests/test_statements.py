"""Tests that each job with a reference SQL query returns the same result as that query."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from modelwatch.catalog import discover_jobs
from modelwatch.schemas import TABLE_SCHEMAS
from tests.support import (
    DISTRIBUTED_CONF,
    assert_matches_sql,
    append_records,
    session_settings,
    read_records,
)

JOBS = discover_jobs()
JOBS_REJECTING_EMPTY_INPUT = (
    "batch_inference",
    "monitor_data_drift",
    "train_forest_and_approve",
)
JOBS_WITH_EMPTY_OUTPUT = (
    "prepare_training_data",
    "split_unstratified",
    "principal_components",
    "fit_logistic_weights",
    "dispatch_alerts",
    "apply_registry_commands",
    "roc_curve",
)

# Table name -> (non-nullable columns, column to skew, whether to add duplicate rows).
DIRTY_DATA_SPECS = {
    "subscribers": ((), "customer_id", True),
    "export_files": (("file_path", "delivered_at", "csv_text"), "csv_text", False),
    "scoring_requests": (("request_id", "batch_id", "requested_at"), "batch_id", True),
    "prediction_log": (
        ("prediction_id", "model_id", "batch_id", "scored_at"),
        "model_id",
        True,
    ),
    "metric_snapshots": (("snapshot_id", "model_id", "logged_at"), "model_id", False),
    "alert_log": (
        ("alert_id", "alert_type", "severity", "raised_at"),
        "alert_source",
        True,
    ),
    "alert_resolutions": (
        ("resolution_id", "alert_id", "resolved_at"),
        "alert_id",
        False,
    ),
    "model_versions": (
        (
            "model_id",
            "model_name",
            "model_version",
            "model_type",
            "stage",
            "trained_at",
        ),
        "model_name",
        False,
    ),
    "model_files": (("file_path", "modified_at", "json_text"), "json_text", False),
    "registry_commands": (
        ("command_id", "issued_at", "model_id", "command"),
        "model_id",
        True,
    ),
    "tracking_runs": (
        ("run_id", "experiment_name", "run_status", "started_at"),
        "experiment_name",
        False,
    ),
    "tuning_trials": (
        ("trial_id", "study_name", "trial_number", "trial_state"),
        "study_name",
        False,
    ),
}


@pytest.fixture(scope="module")
def rough_data(spark, small_data, tmp_path_factory):
    """Copy the sample tables, injecting random nulls, duplicate rows and skew (one value in a third of the rows)."""
    data_dir = str(tmp_path_factory.mktemp("rough"))
    rng = random.Random(1)
    for table_name in TABLE_SCHEMAS:
        non_null_cols, skew_col, add_duplicates = DIRTY_DATA_SPECS[table_name]
        records = read_records(small_data, table_name)
        first_record = dict(records[0])
        for record in records:
            # Seed by row content so duplicates stay identical, as they would in a real log.
            row_rng = random.Random(repr(record))
            if row_rng.random() < 1 / 3:
                record[skew_col] = first_record[skew_col]
            record.update(
                {
                    field: None
                    for field in record
                    if field not in non_null_cols and row_rng.random() < 0.04
                }
            )
        if add_duplicates:
            records += rng.choices(records, k=len(records) // 10) + records[:1] * 40
        append_records(data_dir, table_name, records[::2])
        append_records(data_dir, table_name, records[1::2])
    return data_dir


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table_name in TABLE_SCHEMAS:
        append_records(data_dir, table_name, [])
    return data_dir


def check_jobs_concurrently(request, spark, data_dir):
    """Check jobs for all selected tests using the calling fixture. Small jobs are latency-bound, so threads save time."""

    def check_job(name):
        assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)

    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check_job, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_samples(request, spark, small_data):
    return check_jobs_concurrently(request, spark, small_data)


@pytest.fixture(scope="module")
def on_rough_tables(request, spark, rough_data):
    with session_settings(
        spark, {**DISTRIBUTED_CONF, "spark.sql.session.timeZone": "America/New_York"}
    ):
        return check_jobs_concurrently(request, spark, rough_data)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_data):
    return check_jobs_concurrently(request, spark, empty_data)


@pytest.mark.parametrize("name", JOBS_WITH_EMPTY_OUTPUT)
def test_empty_input_returns_no_rows_on_distributed_path(
    spark, empty_data, distributed, name
):
    assert JOBS[name](spark, empty_data).isEmpty()


@pytest.mark.parametrize("name", JOBS_REJECTING_EMPTY_INPUT)
def test_empty_input_raises_value_error(spark, empty_data, name):
    with pytest.raises(ValueError, match="there are no"):
        JOBS[name](spark, empty_data)
