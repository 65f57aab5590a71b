"""Find repeated substrings across sequences using a generalized suffix array.

The array is built by prefix doubling. A suffix's rank is the number of suffixes that sort before it on their
first ``width`` symbols, and the ranks of two adjacent substrings determine the rank at twice that width. Symbols
that occur only once cannot be part of a repeat, so they are dropped and act as suffix terminators. A segment
between terminators is excluded from later rounds once each of its suffixes is uniquely ranked or fully compared.

Identical suffixes share one array entry, which keeps the array small for heavily duplicated input.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelwatch.llm.groups import join_salted, union_all
from modelwatch.operators.ordering import add_running_aggregates
from modelwatch.runtime import Materializer

SCAN_ENTRIES = 2**12


def longest_earlier_matches(
    symbols_df: DataFrame, store: Materializer, scan_entries: int = SCAN_ENTRIES
) -> DataFrame:
    """Return, per ``sequence`` and ``position``, the ``length`` of the longest substring that also starts earlier.

    ``symbols_df`` must have ``sequence``, ``symbol`` and a global ``position``, with a gap of at least one
    between sequences. Positions without a match are omitted.
    """
    ranks_by_width = _rank_by_prefix_doubling(symbols_df, store)
    suffixes_df = union_all(df.filter("NOT needed") for df in ranks_by_width.values())
    entries_df = store(
        suffixes_df.groupBy("rank").agg(
            F.count("*").alias("size"),
            F.min("position").alias("position"),
            F.min_by("sequence", "position").alias("sequence"),
            F.max("agreed").alias("lcp"),
        )
    )
    first_occurrences_df = _scan_intervals(
        store(_with_lcp(entries_df, ranks_by_width)), store, scan_entries
    )
    # Within an entry, every later suffix matches the first occurrence over its full length.
    full_lengths_df = suffixes_df.select(
        "sequence", "position", (F.col("end") - F.col("position")).alias("length")
    )
    matches_df = (
        full_lengths_df.unionByName(first_occurrences_df)
        .groupBy("sequence", "position")
        .agg(F.min("length").alias("length"))
    )
    return matches_df.filter("length > 0")


def _rank_by_prefix_doubling(
    symbols_df: DataFrame, store: Materializer
) -> dict[int, DataFrame]:
    """Return ranked suffixes keyed by width. In a suffix's last round, its rank is final and ``needed`` is false.

    ``agreed`` is the width at which the suffix's bucket was last split from the preceding bucket. Their longest
    common prefix (LCP) is at least that width and less than twice that width.
    """
    repeated_df = (
        symbols_df.groupBy("symbol").agg(F.count("*").alias("size")).filter("size > 1")
    )
    buckets_df = store(
        add_running_aggregates(
            store(repeated_df), [], ["symbol"], sum_before={"rank": "size"}
        )
    )
    row_number = F.row_number().over(Window.partitionBy("sequence").orderBy("position"))
    suffixes_df = (
        join_salted(
            symbols_df, buckets_df, ["symbol"], "inner", spread_by=F.col("position")
        )
        .withColumn("stretch", F.col("position") - row_number)
        .withColumn(
            "end", F.max("position").over(Window.partitionBy("sequence", "stretch")) + 1
        )
        .selectExpr(
            "sequence", "position", "end", "rank", "0L AS agreed", "true AS open"
        )
    )

    segment_window = Window.partitionBy("sequence", "end").orderBy("position")
    ranks_by_width = {}
    width = 1
    is_segment_active = F.max("open").over(
        segment_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    while True:
        next_rank = F.lead("rank", width, -1).over(segment_window)
        suffixes_df = ranks_by_width[width] = store(
            suffixes_df.withColumns({"next": next_rank, "needed": is_segment_active})
        )
        if suffixes_df.filter("open").isEmpty():
            return ranks_by_width
        suffixes_df = _refine_ranks(
            suffixes_df.filter("open"), width, store
        ).unionByName(suffixes_df.filter("needed AND NOT open"))
        width *= 2


def _refine_ranks(suffixes_df: DataFrame, width: int, store: Materializer) -> DataFrame:
    """Split each bucket by the rank of the next ``width`` symbols."""
    has_more_symbols = F.max(F.col("end") - F.col("position")) > 2 * width
    buckets_df = suffixes_df.groupBy("rank", "next").agg(
        F.count("*").alias("size"), has_more_symbols.alias("unread")
    )
    buckets_df = store(
        add_running_aggregates(
            buckets_df, ["rank"], ["next"], sum_before={"before": "size"}
        )
    )
    refined_df = join_salted(
        suffixes_df, buckets_df, ["rank", "next"], "inner", spread_by=F.col("position")
    ).withColumns(
        {
            "rank": F.col("rank") + F.col("before"),
            "agreed": F.when(F.col("before") > 0, width).otherwise(F.col("agreed")),
            "open": (F.col("size") > 1) & F.col("unread"),
        }
    )
    return refined_df.select(suffixes_df.columns)


def _with_lcp(entries_df: DataFrame, ranks_by_width: dict[int, DataFrame]) -> DataFrame:
    """Extend each entry's ``lcp`` to the exact LCP with its predecessor by comparing ranks at decreasing widths."""
    max_lcp = entries_df.agg(F.max("lcp")).first()[0] or 0
    previous_df = entries_df.select(
        (F.col("rank") + F.col("size")).alias("rank"),
        F.col("position").alias("previous"),
    )
    pairs_df = entries_df.filter("lcp > 1").join(previous_df, "rank")
    for width in sorted(
        (width for width in ranks_by_width if width < max_lcp), reverse=True
    ):
        for side in ("position", "previous"):
            ranks_df = ranks_by_width[width].select(
                F.col("position").alias("at"), F.col("rank").alias(f"{side}_rank")
            )
            pairs_df = pairs_df.withColumn("at", F.col(side) + F.col("lcp")).join(
                ranks_df, "at", "left"
            )
        lcp_increment = F.when(
            F.col("position_rank") == F.col("previous_rank"), width
        ).otherwise(0)
        pairs_df = pairs_df.withColumn("lcp", F.col("lcp") + lcp_increment).select(
            *entries_df.columns, "previous"
        )
    return entries_df.filter("lcp <= 1").unionByName(pairs_df.drop("previous"))


def _scan_intervals(
    entries_df: DataFrame, store: Materializer, scan_entries: int
) -> DataFrame:
    """For each entry, compute the depth of the deepest LCP interval it shares with an earlier position.

    Each task scans one block of the array. An entry remains unresolved only if it has the block's earliest
    position in an interval that reaches the block boundary, so there are at most two per depth. Only these
    entries can affect other blocks, and they are rescanned with a much larger block size.
    """
    num_suffixes = entries_df.agg(F.sum("size")).first()[0] or 0
    entries_df = entries_df.selectExpr(
        "rank", "sequence", "position", "lcp", "0L AS length"
    )
    schema = entries_df.withColumn("undecided", F.lit(True)).schema.toNullable()
    resolved_dfs, block_size = [], scan_entries
    while True:
        blocks = entries_df.withColumn(
            "block", F.expr(f"rank div {block_size}")
        ).groupBy("block")
        scanned_df = store(blocks.applyInArrow(_scan_block, schema))
        if block_size >= num_suffixes:
            return union_all([*resolved_dfs, scanned_df]).select(
                "sequence", "position", "length"
            )
        resolved_dfs.append(scanned_df.filter("NOT undecided"))
        entries_df = scanned_df.filter("undecided").drop("undecided")
        block_size = block_size * min(scan_entries, 1024)


def _scan_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("rank")
    positions = block["position"].to_numpy()
    lcp = block["lcp"].to_numpy()
    # LCP of each entry with its left and right neighbours. At a block boundary it is treated as unbounded.
    left_lcp = np.append(sys.maxsize, lcp[1:])
    right_lcp = np.append(sys.maxsize, lcp[:0:-1])
    left_lengths = _nearest_earlier_lcp(zip(positions.tolist(), left_lcp.tolist()))
    right_lengths = _nearest_earlier_lcp(
        zip(positions[::-1].tolist(), right_lcp.tolist())
    )[::-1]
    lengths = np.maximum.reduce(
        [block["length"].to_numpy(), left_lengths, right_lengths]
    )
    is_unresolved = (
        np.maximum(
            np.minimum.accumulate(left_lcp), np.minimum.accumulate(right_lcp)[::-1]
        )
        > lengths
    )

    lcp = lcp.copy()
    lcp[is_unresolved] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_unresolved)[:-1] + 1)
    )
    passthrough_columns = {
        name: block[name] for name in ("rank", "sequence", "position")
    }
    return pa.table(
        {
            **passthrough_columns,
            "lcp": lcp,
            "length": lengths,
            "undecided": is_unresolved,
        }
    )


def _nearest_earlier_lcp(entries: Iterable[tuple[int, int]]) -> list[int]:
    """Return each entry's LCP with the nearest preceding entry that has a smaller position.

    ``entries`` are (position, LCP with the previous entry) pairs.
    """
    lengths, stack = [], []
    for position, lcp in entries:
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        lengths.append(lcp if stack else 0)
        stack.append((position, lcp))
    return lengths
