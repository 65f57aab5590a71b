"""Helpers for running streaming queries that write to stored tables.

Rows may arrive days late or more than once and must still be counted exactly once. A watermark would drop
late rows, and without one state grows unbounded. The jobs therefore keep their state in time-partitioned
tables: each micro-batch inserts its new keys, then recomputes the results for the affected time range.
Both steps are idempotent, so Spark can safely replay a micro-batch after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from modelwatch.config import StreamSettings
from modelwatch.functions.times import epoch_micros
from modelwatch.operators.joins import join_lookup
from modelwatch.runtime import scratch_tables
from modelwatch.storage.tables import OutputFolder, Table

_PROGRESS_INTERVAL_SECONDS = 5


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    tables: Sequence[Table],
    checkpoint_folder: OutputFolder,
    settings: StreamSettings,
    on_progress: Callable[[StreamingQueryProgress], None] | None = None,
) -> None:
    """Call ``process_batch``, which writes to ``tables``, on each micro-batch until the query terminates.

    Each micro-batch is materialized once to avoid recomputation. Offsets are stored in ``checkpoint_folder``,
    and ``on_progress`` receives Spark's progress report for each completed, non-empty micro-batch.
    """

    def materialize_and_process(batch_df: DataFrame, _: int) -> None:
        with scratch_tables(stream_df.sparkSession) as materialize:
            process_batch(materialize(batch_df))
        for table in tables if settings.purge else ():
            table.purge()

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(materialize_and_process)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_folder.path)
        .trigger(**trigger)
        .start()
    )
    try:
        terminated, last_reported_batch_id = False, -1
        while not terminated:
            terminated = query.awaitTermination(_PROGRESS_INTERVAL_SECONDS)
            for progress in query.recentProgress if on_progress else ():
                if progress.batchId > last_reported_batch_id and progress.numInputRows:
                    on_progress(progress)
                    last_reported_batch_id = progress.batchId
    finally:
        query.stop()


def get_min_event_time(batch_df: DataFrame, time_column: str) -> int | None:
    """Return the batch's earliest event time in epoch microseconds, or ``None`` if it is empty."""
    return batch_df.agg(F.min(epoch_micros(time_column))).first()[0]


def read_affected_windows(history_table: Table, batch_df: DataFrame) -> DataFrame:
    """Read all stored rows whose ``window_start`` appears in the batch."""
    windows_df = batch_df.select("window_start").distinct()
    return join_lookup(
        history_table.read_around(history_table.reach_of(batch_df)),
        windows_df,
        "window_start",
        "left_semi",
    )
