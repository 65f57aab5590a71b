"""Tests that streaming results are unaffected by arrival order, micro-batch boundaries, duplicates and restarts."""

import os
import random
import re
from pathlib import Path
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from modelwatch.catalog import discover_jobs
from modelwatch.config import StreamSettings
from modelwatch.operators import drift
from modelwatch.operators.classifiers import measure
from modelwatch.schemas import FEATURES
from modelwatch.sources.inputs import read_table
from modelwatch.storage.tables import Table
from modelwatch.streaming.alerts import stream_alert_throttle
from modelwatch.streaming.performance import (
    stream_metric_alerts,
    stream_prediction_windows,
    stream_timely_prediction_windows,
)
from modelwatch.streaming.requests import stream_drift_history, stream_realtime_scoring
from tests.support import (
    make_alert,
    assert_matches_sql,
    at,
    column,
    make_customer,
    append_records,
    collect_as_dict,
    request,
    read_records,
)

ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1)
STREAMED_TABLES = {
    "stream_alert_dedup": "alert_log",
    "stream_alert_throttle": "alert_log",
    "stream_prediction_windows": "prediction_log",
    "stream_metric_alerts": "metric_snapshots",
    "stream_drift_history": "scoring_requests",
}


def split_into_batches(records):
    """Split records into two on-time batches and a third batch of late and duplicate records."""
    rng = random.Random(6)
    late_indices = set(
        rng.sample(range(len(records) // 3, len(records)), len(records) // 10)
    )
    on_time = [
        record for index, record in enumerate(records) if index not in late_indices
    ]
    midpoint = len(on_time) // 2
    return (
        on_time[:midpoint],
        on_time[midpoint:],
        [records[index] for index in late_indices] + on_time[midpoint::9],
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_handles_late_and_duplicate_rows_after_crash(
    spark, small_data, data, out, monkeypatch, name
):
    job = discover_jobs()[name]
    table_name = STREAMED_TABLES[name]
    first_batch, second_batch, late_batch = split_into_batches(
        read_records(small_data, table_name)
    )
    append_records(data, "subscribers", read_records(small_data, "subscribers"))
    append_records(data, table_name, first_batch)
    job(spark, data, out.path, pace=ONE_FILE_PER_BATCH)

    original_insert_new = Table.insert_new

    def insert_then_crash(*args):
        original_insert_new(*args)
        raise InterruptedError

    append_records(data, table_name, second_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "insert_new", insert_then_crash)
        job(spark, data, out.path, pace=ONE_FILE_PER_BATCH)

    append_records(data, table_name, late_batch)
    assert_matches_sql(
        job(spark, data, out.path, pace=ONE_FILE_PER_BATCH), name, small_data
    )


def test_throttle_cooldown_spans_periods_and_is_recomputed_for_late_alerts(
    spark, data, out
):
    alerts = [
        make_alert(1, at(minutes=-1)),
        make_alert(2, at(minutes=1)),
        make_alert(3, at(minutes=-4)),
    ]
    for alert, expected in zip(alerts, ([1], [1], [2, 3])):
        append_records(data, "alert_log", [alert])
        assert (
            sorted(column(stream_alert_throttle(spark, data, out.path), "alert_id"))
            == expected
        )


def test_timely_windows_count_rows_within_watermark_once(spark, data, out):
    for day_by_id in ({1: 0, 2: 3}, {1: 0, 3: 0, 4: 20}, {5: 0}):
        common_fields = {"model_id": "m", "batch_id": 1, "predicted": 1}
        records = (
            {"prediction_id": n, "scored_at": at(days=day), **common_fields}
            for n, day in day_by_id.items()
        )
        append_records(data, "prediction_log", records)
        windows_df = stream_timely_prediction_windows(spark, data, out.path)
    assert collect_as_dict(windows_df, "window_start", "predictions") == {
        at(): 2,
        at(days=3): 1,
        at(days=20): 1,
    }
    assert sum(column(out.table("late_predictions").read(), "dropped_rows")) == 1


def test_micro_batch_io_stays_bounded_within_weekly_window(
    spark, data, out, monkeypatch
):
    def load_and_count_rows(table, manifest, folders, schema=None):
        files = (
            file
            for folder in folders
            for file in Path(table.path, folder).glob("*.parquet")
        )
        rows_per_batch[-1] += sum(pq.read_metadata(file).num_rows for file in files)
        return original_load(table, manifest, folders, schema)

    def start_batch_and_insert(*args):
        rows_per_batch.append(0)
        original_insert_new(*args)

    for batch_id in range(50):
        event_times = {
            20 * batch_id + n: at(minutes=100 * batch_id + 5 * n) for n in range(20)
        }
        common_fields = {"model_id": "m", "batch_id": batch_id, "predicted": 1}
        append_records(
            data,
            "prediction_log",
            (
                {"prediction_id": n, "scored_at": ts, **common_fields}
                for n, ts in event_times.items()
            ),
        )
        latest_file = max(
            Path(data, "prediction_log.parquet").iterdir(), key=os.path.getmtime
        )
        os.utime(latest_file, (batch_id, batch_id))
    # Written rows are read back to get their timestamps, so this counts both reads and writes.
    rows_per_batch = []
    original_load = Table._load
    original_insert_new = Table.insert_new
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_load", load_and_count_rows)
        patch.setattr(Table, "insert_new", start_batch_and_insert)
        windows_df = stream_prediction_windows(
            spark, data, out.path, pace=StreamSettings(files_per_batch=1, purge=True)
        )

    assert_matches_sql(windows_df, "stream_prediction_windows", data)
    assert len(rows_per_batch) == 50 and median(rows_per_batch[-12:]) <= 1.25 * median(
        rows_per_batch[1:13]
    )
    rows_on_disk = sum(
        pq.read_metadata(file).num_rows
        for file in Path(out.path).glob("*/data/**/*.parquet")
    )
    assert rows_on_disk == 1000 + windows_df.count()
    assert all(
        len(out.table(name).folders()) <= 16
        for name in ("seen_predictions", "prediction_windows")
    )


def test_metric_baselines_persist_across_on_time_and_late_snapshots(spark, data, out):
    for hours in ([0, 1, 2, 3, 4, 5], [8], [9, 10, 11, 12], [7], [200], [6]):
        snapshots = (
            {"snapshot_id": n, "logged_at": at(hours=n), "accuracy": 0.99 - n % 4 / 10}
            for n in hours
        )
        append_records(
            data,
            "metric_snapshots",
            (snapshot | {"model_id": "m"} for snapshot in snapshots),
        )
        assert_matches_sql(
            stream_metric_alerts(spark, data, out.path), "stream_metric_alerts", data
        )


def test_reference_rank_lookup_avoids_linear_page_scan(
    spark, data, monkeypatch, capsys
):
    append_records(data, "subscribers", [make_customer(tenure=i) for i in range(30)])
    append_records(data, "scoring_requests", [request(i, tenure=90) for i in range(9)])
    original_with_ranks = drift._with_reference_ranks

    def rank_and_explain(*args):
        ranked_df = original_with_ranks(*args)
        ranked_df.explain()
        return ranked_df

    monkeypatch.setattr(drift, "_with_reference_ranks", rank_and_explain)
    assert column(stream_drift_history(spark, data), "drifted_features") == [["tenure"]]
    plan = capsys.readouterr().out
    assert "reference_below" in plan and "lambdafunction" not in plan


def test_requests_are_shuffled_once_per_micro_batch_before_write(
    spark, data, distributed, monkeypatch, capsys
):
    append_records(data, "subscribers", [make_customer(tenure=i) for i in range(30)])
    for request_ids in (range(20), range(10, 30)):
        append_records(
            data,
            "scoring_requests",
            [
                request(n, requested_at=at(days=n % 2 * 8), tenure=90)
                for n in request_ids
            ]
            * 2,
        )
    original_placed = Table._placed

    def partition_and_explain(*args):
        partitioned_df = original_placed(*args)
        partitioned_df.explain("formatted")
        return partitioned_df

    monkeypatch.setattr(Table, "_placed", partition_and_explain)
    assert_matches_sql(
        stream_drift_history(spark, data, pace=ONE_FILE_PER_BATCH),
        "stream_drift_history",
        data,
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert sum(columns.count("#") > len(FEATURES) for columns in exchange_inputs) == 2
