"""Exact top-k maximum inner product search over vectors bucketed by norm.

The score is |q| |v| cos. Given a lower bound on a query's k-th best score, a match in a bucket with maximum
norm l needs a cosine similarity of at least bound / (|q| l), called the local threshold. If it exceeds 1, the
bucket is skipped. Otherwise candidates are pruned either by norm or by feasible direction along the query's
largest coordinates, whichever is cheaper, and the remaining candidates are scored.

The few thousand vectors with the largest norms seed each query's threshold, and the query is replicated only
to the norm bins that can still meet it. Each task searches one block of vectors for one block of queries. Block
sizes are bounded regardless of the norm distribution, and neither side is collected or broadcast in full.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from modelwatch.functions.columns import collection_literal, quoted
from modelwatch.operators.ordering import top_rows
from modelwatch.runtime import (
    records_to_dataframe,
    materialize,
    collect_records,
    scratch_tables,
)

_NORM_BINS_PER_DOUBLING = 4
_FOCUS_COORDINATES = 4
# Approximate cost of scoring one candidate pair, relative to one element of a matrix product.
_CANDIDATE_PAIR_COST = 8
# Relax bounds by this tolerance so that rounding errors never prune a tie.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BlockSizes:
    """Row counts for query blocks, vector blocks, buckets within a block and the seed set for initial thresholds."""

    queries: int = 2048
    vectors: int = 16384
    bucket: int = 1024
    seeds: int = 2048


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    skip_same_id: bool = True,
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, 1-based ``rank``, vector ID and ``score``.

    IDs must be integers, and ties are broken by the smaller ID. Integer vectors yield exact 64-bit scores that
    saturate on overflow; other types yield doubles. Rows with a null ID, a null vector, or a null or non-finite
    component are dropped. Shorter vectors are zero-padded. Inputs are not deduplicated: duplicate vectors occupy
    separate ranks and duplicate queries each get their own results. Other columns are ignored, and the result
    is empty if either input is empty. ``sizes`` does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = (
        df.schema[vector_column].dataType.elementType for df in (queries, vectors)
    )
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )

    def search_block(query_table: pa.Table, offered: pa.Table) -> pa.Table:
        top_k = _search_top_k(query_table, offered, k, sizes.bucket, skip_same_id)
        query_columns = {
            "row": query_table["row"].take(top_k.query),
            "query_id": query_table["id"].take(top_k.query),
        }
        return pa.table({**query_columns, "id": top_k.id, "score": top_k.score})

    with scratch_tables(vectors.sparkSession) as store:
        queries, vectors = (
            _filter_valid_vectors(df, id_column, vector_column, numeric_type)
            for df in (queries, vectors)
        )
        vectors = store(vectors)
        queries = store(
            _with_score_thresholds(queries, vectors, k, sizes, skip_same_id)
        )
        query_groups, vector_groups = (
            df.groupBy("grade", "part", "block")
            for df in _replicate_blocks(queries, vectors, sizes)
        )
        candidates_df = query_groups.cogroup(vector_groups).applyInArrow(
            search_block, f"row long, query_id long, id long, score {numeric_type}"
        )
        top_k_df = top_rows(
            candidates_df, ["row"], [F.desc("score"), "id"], k, place="rank"
        )
        return materialize(
            top_k_df.select("query_id", "rank", F.col("id").alias(id_column), "score")
        )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, number: str
) -> DataFrame:
    rows = rows.selectExpr(
        f"bigint({quoted(id_column)}) AS id",
        f"{quoted(vector_column)}::array<{number}> AS vector",
    )
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    valid_df = rows.withColumn("norm", norm).filter(
        F.isnotnull("id") & (F.col("norm") < math.inf)
    )
    return valid_df.withColumn("row", F.monotonically_increasing_id())


def _with_score_thresholds(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    sizes: BlockSizes,
    skip_same_id: bool,
) -> DataFrame:
    """Add ``floor``, a lower bound on each query's k-th best score, computed from the largest-norm vectors."""
    seeds = vectors.orderBy(F.desc("norm"), "id").limit(sizes.seeds).toArrow()

    def compute_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pa.table(batch).to_batches(sizes.queries):
                thresholds = _search_top_k(
                    pa.table(block), seeds, k, sizes.bucket, skip_same_id
                ).floors
                yield block.drop_columns("floor").append_column(
                    "floor", pa.array(thresholds)
                )

    unbounded_df = queries.withColumn("floor", F.lit(-math.inf))
    return unbounded_df.mapInArrow(compute_thresholds, unbounded_df.schema.toNullable())


def _replicate_blocks(
    queries: DataFrame, vectors: DataFrame, sizes: BlockSizes
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and vectors to every task that needs them.

    Bin statistics are safe to collect because the range of a double allows only a few thousand norm bins.
    """
    norm_bin = F.coalesce(
        F.floor(F.log2("norm") * _NORM_BINS_PER_DOUBLING), F.lit(-(2**31))
    )
    vectors = vectors.withColumn("grade", norm_bin)
    aggregates = F.max("norm").alias("longest"), F.ceil(
        F.count("*") / sizes.vectors
    ).alias("parts")
    bin_stats = collect_records(vectors.groupBy("grade").agg(*aggregates))
    bin_schema = "grade long, longest double, parts long"

    min_norm = F.coalesce(F.try_divide("floor", "norm"), F.lit(0.0))
    num_queries, global_min_norm = queries.agg(F.count("*"), F.min(min_norm)).first()
    num_blocks = max(1, math.ceil(num_queries / sizes.queries))

    def explode_range(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    candidate_bins = F.filter(
        collection_literal(bin_stats, f"array<struct<{bin_schema}>>"),
        lambda stats: stats.longest >= min_norm,
    )
    query_blocks_df = (
        queries.select("*", F.inline(candidate_bins))
        .withColumn("block", F.pmod(F.xxhash64("row"), F.lit(num_blocks)))
        .withColumn("part", explode_range(F.col("parts")))
    )
    vector_blocks_df = (
        vectors.filter(F.col("norm") >= F.lit(global_min_norm))
        .join(
            F.broadcast(
                records_to_dataframe(vectors.sparkSession, bin_stats, bin_schema)
            ),
            "grade",
        )
        .withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
        .withColumn("block", explode_range(F.lit(num_blocks)))
    )
    return query_blocks_df, vector_blocks_df


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> _VectorBatch:
        components = pc.list_flatten(rows["vector"]).to_numpy()
        values = np.zeros((len(rows), width), components.dtype)
        values[
            np.arange(width) < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
        ] = components
        return cls(rows["id"].to_numpy(), values, rows["norm"].to_numpy())

    def take(self, rows: np.ndarray | slice) -> _VectorBatch:
        return _VectorBatch(*(field[rows] for field in self))

    def directions(self) -> np.ndarray:
        return self.values / np.where(self.norms > 0, self.norms, 1)[:, None]


class _TopKAccumulator(NamedTuple):
    """Running top-k (query index, ID, score) results, with a threshold just below each query's k-th best score."""

    query: np.ndarray
    id: np.ndarray
    score: np.ndarray
    floors: np.ndarray


def _search_top_k(
    query_table: pa.Table,
    offered: pa.Table,
    k: int,
    bucket_size: int,
    skip_same_id: bool,
) -> _TopKAccumulator:
    """Search the buckets in descending norm order, tightening the score thresholds after each one."""
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (query_table, offered)
    )
    queries = _VectorBatch.of(query_table, width)
    thresholds = query_table["floor"].to_numpy().copy()
    offered = offered.sort_by([("norm", "descending"), ("id", "ascending")])
    top_k = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.values.dtype),
    )
    for offset in range(0, len(offered), bucket_size):
        bucket = _VectorBatch.of(offered.slice(offset, bucket_size), width)
        candidates = [
            top_k,
            *_search_bucket(queries, thresholds, bucket, k, skip_same_id),
        ]
        query_idx, ids, scores = map(np.concatenate, zip(*candidates))
        order = np.lexsort((~ids, scores, -query_idx))[::-1]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = tuple(values[order[ranks < k]] for values in (query_idx, ids, scores))
        kth_idx = order[ranks == k - 1]
        margin = (
            _TOLERANCE * queries.norms[query_idx[kth_idx]] * offered["norm"][0].as_py()
        )
        thresholds[query_idx[kth_idx]] = np.maximum(
            thresholds[query_idx[kth_idx]], scores[kth_idx] - margin
        )
    return _TopKAccumulator(*top_k, thresholds)


def _search_bucket(
    queries: _VectorBatch,
    floors: np.ndarray,
    bucket: _VectorBatch,
    k: int,
    skip_same_id: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query indices, IDs, scores) that meet the thresholds, using coordinate pruning, then norm pruning."""
    with np.errstate(divide="ignore", invalid="ignore"):
        min_norms = np.where(floors > 0, floors / queries.norms, 0)
        min_cosines = np.where(floors > 0, min_norms / bucket.norms[0], 0)
    norm_candidate_counts = np.searchsorted(-bucket.norms, -min_norms, side="right")

    prunable_idx = np.flatnonzero((min_cosines > 0) & (min_cosines <= 1))
    selected_idx, query_idx, vector_idx = _prune_by_coordinates(
        queries.take(prunable_idx),
        min_cosines[prunable_idx],
        norm_candidate_counts[prunable_idx],
        bucket,
    )
    left = queries.take(prunable_idx[query_idx])
    right = bucket.take(vector_idx)
    scores = _products(left, right, lambda a, b: (a * b).sum(axis=1))
    is_candidate = (scores >= floors[prunable_idx[query_idx]]) & (
        (left.ids != right.ids) | (not skip_same_id)
    )
    yield prunable_idx[query_idx][is_candidate], right.ids[is_candidate], scores[
        is_candidate
    ]

    norm_candidate_counts[prunable_idx[selected_idx]] = 0
    remaining_idx = np.flatnonzero(norm_candidate_counts)
    left = queries.take(remaining_idx)
    right = bucket.take(np.argsort(bucket.ids[: norm_candidate_counts.max(initial=0)]))
    scores = _products(left, right, lambda a, b: a @ b.T)
    is_candidate = (scores >= floors[remaining_idx, None]) & (
        (left.ids[:, None] != right.ids) | (not skip_same_id)
    )
    query_idx, vector_idx = np.nonzero(_top_k_mask(scores, is_candidate, k))
    yield remaining_idx[query_idx], right.ids[vector_idx], scores[query_idx, vector_idx]


def _prune_by_coordinates(
    queries: _VectorBatch,
    min_cosines: np.ndarray,
    norm_candidate_counts: np.ndarray,
    bucket: _VectorBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the queries for which coordinate pruning is cheaper, and their candidate (query, vector) indices.

    If a vector is within a given angle of the query, their angles to any axis differ by at most that angle.
    """
    unit_queries = queries.directions()
    unit_vectors = bucket.directions()
    focus_dims = np.argsort(-np.abs(unit_queries), axis=1)[:, :_FOCUS_COORDINATES]
    axis_angles = np.arccos(np.take_along_axis(unit_queries, focus_dims, 1).clip(-1, 1))
    max_angles = np.arccos(min_cosines)[:, None]
    lower = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - math.sqrt(_TOLERANCE)
    upper = np.cos(np.maximum(axis_angles - max_angles, 0)) + math.sqrt(_TOLERANCE)

    # Concatenate one sorted list per coordinate, offsetting each by a further 4 so the result stays sorted.
    order = np.argsort(unit_vectors.T, axis=1)
    sorted_coords = (
        np.take_along_axis(unit_vectors.T, order, 1)
        + 4 * np.arange(len(order))[:, None]
    ).ravel()
    starts, stops = (
        np.searchsorted(sorted_coords, bound[:, 0] + 4 * focus_dims[:, 0])
        for bound in (lower, upper)
    )
    selected_idx = np.flatnonzero(
        (stops - starts) * _CANDIDATE_PAIR_COST < norm_candidate_counts
    )

    counts = (stops - starts)[selected_idx]
    query_idx = np.repeat(selected_idx, counts)
    vector_idx = order.ravel()[
        np.arange(counts.sum())
        + np.repeat(stops[selected_idx] - np.cumsum(counts), counts)
    ]
    candidate_coords = unit_vectors[vector_idx[:, None], focus_dims[query_idx]]
    is_feasible = (
        (candidate_coords >= lower[query_idx]) & (candidate_coords <= upper[query_idx])
    ).all(axis=1)
    return selected_idx, query_idx[is_feasible], vector_idx[is_feasible]


def _products(
    left: _VectorBatch, right: _VectorBatch, multiply: Callable
) -> np.ndarray:
    """Compute inner products, using doubles for integer vectors whenever the result is exact."""
    if (
        left.values.dtype.kind == "f"
        or left.norms.max(initial=0) * right.norms.max(initial=0) < 2**52
    ):
        return multiply(left.values.astype(float), right.values.astype(float)).astype(
            left.values.dtype
        )
    exact_products = multiply(left.values.astype(object), right.values.astype(object))
    return np.clip(exact_products, -(2**63), 2**63 - 1).astype(np.int64)


def _top_k_mask(scores: np.ndarray, good: np.ndarray, k: int) -> np.ndarray:
    """Restrict the ``good`` mask in place to each row's top ``k`` scores, breaking ties by lowest column index."""
    row_idx = np.flatnonzero(good.sum(axis=1) > k)
    if len(row_idx):
        masked_scores = np.where(good[row_idx], scores[row_idx], scores.min())
        kth_scores = np.partition(masked_scores, -k, axis=1)[:, [-k]]
        is_tied = good[row_idx] & (masked_scores == kth_scores)
        good[row_idx] = (masked_scores > kth_scores) | (
            is_tied & (is_tied.cumsum(axis=1) <= k)
        )
    return good
