"""Replay of ordered transitions for a small state machine, parallelized even within one long history.

A transition is a lookup table from old state to new state. Transitions compose, so each range partition
reduces to a single transition regardless of its start state. A prefix scan over those gives each start state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.operators.ordering import (
    RANGE_ID,
    SortKeys,
    cut_into_ranges,
    read_partition_table,
    join_range_metadata,
)
from modelwatch.runtime import is_broadcastable


def with_state_before(
    df: DataFrame, group_cols: Sequence[str], sort_keys: SortKeys, transition: Column
) -> DataFrame:
    """Add ``state_before``, the index of the state before each row's transition is applied.

    ``transition`` is an int array that maps each state index to the next state index.
    A group's first row must set the state unconditionally; its own ``state_before`` is undefined.
    """
    transitions = df.withColumn("_change", transition)
    if is_broadcastable(df):
        partitioned = transitions.repartition(*group_cols).withColumn(
            "_start", F.lit(0)
        )
    else:
        partitioned = cut_into_ranges(
            transitions, [*group_cols, *sort_keys], held_in_memory=True
        )
        composed = partitioned.sortWithinPartitions(*group_cols, *sort_keys).mapInArrow(
            _compose_range_transitions, f"{RANGE_ID} int, _change array<int>"
        )
        # The composed transitions form a history with one row per range; replay it to get the start states.
        range_history = (
            composed.withColumn("_start", F.lit(0))
            .repartition(1)
            .sortWithinPartitions(RANGE_ID)
        )
        partitioned = join_range_metadata(
            partitioned,
            range_history.mapInArrow(
                partial(_replay_transitions, [RANGE_ID]), f"{RANGE_ID} int, _start int"
            ),
        )
    replayed = partitioned.sortWithinPartitions(*group_cols, *sort_keys).mapInArrow(
        partial(_replay_transitions, df.columns), f"{df.schema.toDDL()}, _start int"
    )
    return replayed.withColumnRenamed("_start", "state_before")


def _compose_prefix_transitions(history: pa.Table) -> np.ndarray:
    """Return an inclusive prefix scan, where row i is the composition of transitions 0 through i."""
    composed = (
        history["_change"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(history), -1)
        .copy()
    )
    stride = 1
    # Stop early once the remaining rows each map all states to one state, as earlier rows cannot affect them.
    while stride < len(composed) and (composed[stride:] != composed[stride:, :1]).any():
        composed[stride:] = np.take_along_axis(
            composed[stride:], composed[:-stride], axis=1
        )
        stride *= 2
    return composed


def _compose_range_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for history in read_partition_table(batches):
        yield from pa.table(
            {
                RANGE_ID: history[RANGE_ID][:1],
                "_change": [_compose_prefix_transitions(history)[-1]],
            }
        ).to_batches()


def _replay_transitions(
    columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the partition's start state in ``_start`` with the state before each row."""
    for history in read_partition_table(batches):
        start_state = history["_start"][0].as_py()
        states_before = np.insert(
            _compose_prefix_transitions(history)[:-1, start_state], 0, start_state
        )
        yield from history.select(columns).append_column(
            "_start", pa.array(states_before)
        ).to_batches()
