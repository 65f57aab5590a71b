"""Skew-tolerant running aggregates, ranks and rolling windows.

A plain window sorts each group in a single task. These operators instead range-partition the table into
ranges of similar size, run the window within each range, and apply offsets from the preceding ranges.
Inputs small enough for one task skip range partitioning.

``order`` must be unique within a group: tied rows cannot be split across ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelwatch.runtime import (
    checkpoint,
    is_broadcastable,
    materialize,
    get_shuffle_partitions,
    estimate_num_partitions,
)

SortKeys = Sequence[Column | str]
Measures = Mapping[str, Column | str]

RANGE_ID = "_range"
_LOOKBACK_ROWS_PER_TASK = 100_000
_IN_MEMORY_RANGE_BYTES = 64 * 1024**2
_MIN_GROUP_PARTITION_BYTES = 512 * 1024
_ALWAYS_SHORT_ROWS = 50_000
_SHORT_GROUPS_PER_TASK = 16


def apply_by_group_size(
    rows: DataFrame,
    by: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, is_small)`` to small and large groups separately and union the results.

    A small group is a fraction of one task's input, so it needs no range partitioning. The number of large
    groups is bounded by the task count, regardless of table size. Sizing the groups takes an extra scan of the keys.
    """
    if not by or is_broadcastable(rows):
        return transform(rows, bool(by))
    # Groups with colliding hashes are counted together. This only affects the execution strategy.
    group_hash = F.xxhash64(*by)
    group_sizes = rows.groupBy(group_hash.alias("group")).agg(
        F.count("*").alias("size")
    )
    threshold = f"greatest(total / {_SHORT_GROUPS_PER_TASK * get_shuffle_partitions(rows)}, {_ALWAYS_SHORT_ROWS})"
    large_groups = (
        group_sizes.withColumn("total", group_sizes.agg(F.sum("size")).scalar())
        .filter(f"size > {threshold}")
        .collect()
    )
    if not large_groups:
        return transform(rows, True)
    if sum(row.size for row in large_groups) == large_groups[0].total:
        return transform(rows, False)
    is_large = group_hash.isin([row.group for row in large_groups])
    return transform(rows.filter(~is_large), True).unionByName(
        transform(rows.filter(is_large), False)
    )


def repartition_by_group(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition small groups by key so that all downstream per-group operations reuse one shuffle.

    A task then buffers its rows for two operations at once, so a large input gets up to twice the usual partitions.
    """
    partition_args = (
        []
        if is_broadcastable(rows)
        else [
            min(
                estimate_num_partitions(rows, _MIN_GROUP_PARTITION_BYTES),
                2 * get_shuffle_partitions(rows),
            )
        ]
    )
    return rows.repartition(*partition_args, *by)


def cut_into_ranges(
    rows: DataFrame, order: SortKeys, *, held_in_memory: bool = False
) -> DataFrame:
    """Range-partition the rows by ``order`` and add the partition ID as column ``RANGE_ID``.

    Spark resamples the boundaries for every query, so a checkpoint pins them. Ranges that are
    ``held_in_memory`` cannot spill, so their count scales with the input size.
    """
    partition_args = (
        [estimate_num_partitions(rows, _IN_MEMORY_RANGE_BYTES)]
        if held_in_memory
        else []
    )
    return checkpoint(
        rows.repartitionByRange(*partition_args, *order).withColumn(
            RANGE_ID, F.spark_partition_id()
        )
    )


def join_range_metadata(ranges: DataFrame, facts: DataFrame) -> DataFrame:
    """Left-join at most one metadata row per range to ``cut_into_ranges`` output, keeping one partition per range."""
    facts = materialize(facts)
    if is_broadcastable(facts):
        return ranges.join(F.broadcast(facts), RANGE_ID, "left")
    return ranges.join(facts, RANGE_ID, "left").repartitionById(
        max(ranges.rdd.getNumPartitions(), 1), RANGE_ID
    )


def read_partition_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a ``mapInArrow`` partition as a single Arrow table, or nothing if it is empty."""
    if batch_list := list(batches):
        yield pa.Table.from_batches(batch_list)


def add_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: SortKeys,
    *,
    sum_before: Measures | None = None,
    max_before: Measures | None = None,
    totals: Measures | None = None,
    bounded_groups: bool = False,
) -> DataFrame:
    """Add running aggregates per group, each given as a mapping from output column name to input expression.

    ``sum_before`` and ``max_before`` cover the preceding rows of the group (0 and null for the first row);
    ``totals`` sums the whole group. Set ``bounded_groups`` if groups are known to be small, by design or by count.
    """
    measures = (sum_before or {}, max_before or {}, totals or {})
    if by and (bounded_groups or is_broadcastable(rows)):
        return rows.withColumns(_build_running_columns(by, order, *measures))

    sums, maxima, totals = measures
    partitioned_df = cut_into_ranges(rows, [*by, *order])
    partial_df = partitioned_df.repartitionById(
        get_shuffle_partitions(rows), RANGE_ID
    ).withColumns(
        {
            **_build_running_columns([RANGE_ID, *by], order, *measures),
            "_piece": F.struct(RANGE_ID, *by),
        }
    )
    # The offsets are safe to broadcast: at most two groups per range cross a range boundary.
    joined_df = partial_df.join(
        F.broadcast(_compute_range_offsets(partitioned_df, by, *measures)),
        "_piece",
        "left",
    )
    offsets = F.col("_carried")
    return joined_df.withColumns(
        {name: F.col(name) + F.coalesce(offsets[name], F.lit(0)) for name in sums}
        | {name: F.greatest(name, offsets[name]) for name in maxima}
        | {name: F.coalesce(offsets[name], name) for name in totals}
    ).drop(RANGE_ID, "_piece", "_carried")


def _build_running_columns(
    by: Sequence[str],
    order: SortKeys,
    sums: Measures,
    maxima: Measures,
    totals: Measures,
) -> dict[str, Column]:
    window = Window.partitionBy(*by).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        {
            name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
            for name, value in sums.items()
        }
        | {name: F.max(value).over(preceding_window) for name, value in maxima.items()}
        | {name: F.sum(value).over(full_window) for name, value in totals.items()}
    )


def _compute_range_offsets(
    partitioned_df: DataFrame,
    by: Sequence[str],
    sums: Measures,
    maxima: Measures,
    totals: Measures,
) -> DataFrame:
    """Compute per-range offsets and group totals for groups that span multiple ranges."""
    partial_df = partitioned_df.groupBy(RANGE_ID, *by).agg(
        *(F.sum(value).alias(name) for name, value in {**sums, **totals}.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    offset_cols = _build_running_columns(
        by,
        [RANGE_ID],
        *({name: name for name in measures} for measures in (sums, maxima, totals)),
    )
    return (
        partial_df.withColumns(
            {**offset_cols, "_pieces": F.count("*").over(Window.partitionBy(*by))}
        )
        .filter("_pieces > 1")
        .select(
            F.struct(RANGE_ID, *by).alias("_piece"),
            F.struct(*offset_cols).alias("_carried"),
        )
    )


def add_row_index(
    rows: DataFrame, by: Sequence[str], order: SortKeys, name: str
) -> DataFrame:
    """Add a 0-based, 64-bit row index within each group."""
    return add_running_aggregates(rows, by, order, sum_before={name: F.lit(1)})


def add_row_number(
    rows: DataFrame, by: Sequence[str], order: SortKeys, name: str
) -> DataFrame:
    """Add a 1-based, 32-bit row number within each group."""
    return add_row_index(rows, by, order, name).withColumn(
        name, (F.col(name) + 1).cast("int")
    )


def top_rows(
    rows: DataFrame,
    by: Sequence[str],
    order: SortKeys,
    count: int,
    place: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with the row number in column ``place`` if given.

    Spark applies the limit in every task before the shuffle, so skewed groups are not a bottleneck.
    """
    ranked_df = rows.withColumn(
        "_place", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    top_df = ranked_df.filter(F.col("_place") <= count)
    return top_df.withColumnRenamed("_place", place) if place else top_df.drop("_place")


def add_rolling_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: SortKeys,
    depth: int,
    aggregates: Mapping[str, Column],
    *,
    rows_per_task: int = _LOOKBACK_ROWS_PER_TASK,
) -> DataFrame:
    """Add aggregates over a rolling window of up to ``depth`` preceding rows in each group.

    Large groups are split into chunks; the last rows of each chunk are replicated to the next to fill its window.
    """

    def build_rolling_columns(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols).orderBy(*order).rowsBetween(-depth, -1)
        )
        return {name: aggregate.over(window) for name, aggregate in aggregates.items()}

    if is_broadcastable(rows):
        return rows.withColumns(build_rolling_columns(*by))
    chunk_size = max(rows_per_task, depth)
    chunk_id = F.expr(f"_position div {chunk_size}")
    last_chunk_id = F.expr(f"(_position + {depth}) div {chunk_size}")
    return (
        add_row_index(rows, by, order, "_position")
        .withColumn("_stretch", F.explode(F.sequence(chunk_id, last_chunk_id)))
        .withColumns(build_rolling_columns(*by, "_stretch"))
        .filter(F.col("_stretch") == chunk_id)
        .drop("_position", "_stretch")
    )
