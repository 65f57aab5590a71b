"""Exact rate limiting of events, parallelized even within a single group.

An event is allowed if the cooldown has elapsed since its group's last *allowed* event. A window function cannot
express this, because each decision depends on the previous one. With events sorted by group and time, every event
has a successor, the first event that may be allowed after it, and the allowed events form the successor chain
starting at the first event. The chain is computed in three steps:

1. The sorted events are range-partitioned. For every possible entry point of the chain, each range emits the
   last event it would allow (its *exit*). Most entry points share an exit, so the output is small.
2. Each exit is linked to the exit it leads to in a later range, and these edges are traversed by pointer
   doubling, in a number of iterations logarithmic in the number of ranges.
3. Each range throttles its own events, given the last allowed event before it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.operators.joins import join_lookup
from modelwatch.operators.ordering import (
    RANGE_ID,
    SortKeys,
    add_running_aggregates,
    cut_into_ranges,
    read_partition_table,
    join_range_metadata,
)
from modelwatch.runtime import Materializer, is_broadcastable, scratch_tables

_EXIT_SCHEMA = (
    "exit_number bigint, entry_group string, latest_entry bigint, "
    "in_range int, group string, free_from bigint, event_id bigint"
)


def throttle_events(
    events: DataFrame,
    *,
    group: Column,
    time: Column,
    wait: Column,
    event_id: str,
    ties: SortKeys = (),
) -> DataFrame:
    """Add ``blocked_by``: null if the event is allowed, otherwise the ID of the allowed event that blocks it.

    ``group`` must be a non-null string; ``time`` and the group's positive cooldown ``wait`` are integers in the
    same unit. Simultaneous events are ordered by ``ties`` and then by ``event_id``, a unique 64-bit ID.
    """
    sort_keys = ["_group", "_time", *ties, event_id]
    keyed_df = events.withColumns({"_group": group, "_time": time, "_wait": wait})
    if is_broadcastable(events):
        partitioned_df = keyed_df.repartition("_group").withColumn(
            "_before", F.lit(None).cast("int")
        )
    else:
        partitioned_df = cut_into_ranges(keyed_df, sort_keys, held_in_memory=True)
        exits = partitioned_df.sortWithinPartitions(sort_keys).mapInArrow(
            partial(_find_candidate_exits, event_id), _EXIT_SCHEMA
        )
        with scratch_tables(events.sparkSession) as materializer:
            partitioned_df = join_range_metadata(
                partitioned_df,
                _resolve_previous_exits(materializer(exits), materializer),
            )
    schema = f"{events.schema.toDDL()}, blocked_by bigint"
    return partitioned_df.sortWithinPartitions(sort_keys).mapInArrow(
        partial(_throttle_partition, event_id, events.columns), schema
    )


def _find_successors(events: pa.Table) -> tuple[np.ndarray, int]:
    """Return each event's successor index in the range (``len(events)`` if none) and the size of the first group."""
    times = events["_time"].to_numpy()
    cooldowns = events["_wait"].to_numpy()
    is_group_boundary = pc.not_equal(
        events["_group"][1:], events["_group"][:-1]
    ).to_numpy()
    group_bounds = [0, *(np.flatnonzero(is_group_boundary) + 1), len(times)]
    successors = np.empty(len(times), np.int64)
    for start, stop in pairwise(group_bounds):
        successors[start:stop] = start + np.searchsorted(
            times[start:stop], times[start:stop] + cooldowns[start]
        )
    return successors, group_bounds[1]


def _find_candidate_exits(
    event_id: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per candidate exit of the range, with the latest entry event that leads to it."""
    for events in read_partition_table(batches):
        successors, _ = _find_successors(events)
        last_allowed = np.where(
            successors < len(events), successors, np.arange(len(events))
        )
        while not np.array_equal(next_hop := last_allowed[last_allowed], last_allowed):
            last_allowed = next_hop
        exit_by_entry = last_allowed[: successors[0] + 1]
        entry_indices = np.flatnonzero(np.diff(exit_by_entry, append=-1))
        entries = events.take(entry_indices)
        exits = events.take(exit_by_entry[entry_indices])
        yield from pa.table(
            {
                "exit_number": (events[RANGE_ID][0].as_py() << 32)
                + np.arange(len(entry_indices)),
                "entry_group": entries["_group"],
                "latest_entry": entries["_time"],
                "in_range": exits[RANGE_ID],
                "group": exits["_group"],
                "free_from": pc.add(exits["_time"], exits["_wait"]),
                "event_id": exits[event_id],
            }
        ).to_batches()


def _resolve_previous_exits(exits: DataFrame, materializer: Materializer) -> DataFrame:
    """For each range, return the last preceding exit on the successor chain as ``_before``."""
    edges = materializer(_build_exit_edges(exits))
    reachable = exits.agg(F.min("exit_number").alias("source"))
    while not (
        frontier := materializer(
            edges.join(reachable, "source", "left_semi").selectExpr("target as source")
        )
    ).isEmpty():
        reachable = reachable.union(frontier)
        next_edges = edges.selectExpr("source as target", "target as beyond")
        edges = materializer(
            join_lookup(edges, next_edges, "target", "inner").selectExpr(
                "source", "beyond as target"
            )
        )
    range_exit = F.expr(
        "max(struct(exit_number, group, free_from, event_id)) filter (where source is not null) as own"
    )
    exits_by_range = (
        exits.join(reachable, F.expr("exit_number = source"), "left")
        .groupBy("in_range")
        .agg(range_exit)
    )
    previous_exits = add_running_aggregates(
        exits_by_range, [], ["in_range"], max_before={"_before": "own"}
    )
    return previous_exits.select(F.col("in_range").alias(RANGE_ID), "_before")


def _build_exit_edges(exits: DataFrame) -> DataFrame:
    """Link each exit (``source``) to the first exit (``target``) reachable once its cooldown expires."""
    sources = exits.selectExpr("group", "free_from as time", "exit_number as source")
    targets = exits.selectExpr(
        "entry_group as group", "latest_entry as time", "exit_number as arrival"
    )
    descending_order = [
        F.desc("group"),
        F.desc("time"),
        F.desc_nulls_last("arrival"),
        "source",
    ]
    timeline = sources.unionByName(targets, allowMissingColumns=True)
    edges = add_running_aggregates(
        timeline, [], descending_order, max_before={"nearest": -F.col("arrival")}
    )
    return edges.selectExpr("source", "-nearest as target").dropna()


def _throttle_partition(
    event_id: str, columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for events in read_partition_table(batches):
        successors, first_group_size = _find_successors(events)
        event_ids = events[event_id].to_numpy()
        previous_exit = events["_before"][0].as_py()
        blocked_by = np.empty(len(events), np.int64)
        is_allowed = np.zeros(len(events), bool)
        index = 0
        if previous_exit and previous_exit["group"] == events["_group"][0].as_py():
            index = np.searchsorted(
                events["_time"].to_numpy()[:first_group_size],
                previous_exit["free_from"],
            )
            blocked_by[:index] = previous_exit["event_id"]
        while index < len(events):
            is_allowed[index] = True
            blocked_by[index : successors[index]] = event_ids[index]
            index = successors[index]
        yield from events.select(columns).append_column(
            "blocked_by", pa.array(blocked_by, mask=is_allowed)
        ).to_batches()
