"""Shared utilities for tree ensembles on large tables: one-byte feature binning and histogram-based tree growth.

MLlib stores several objects per row and iterates over them for every tree and level. Here each task builds histograms
one block of rows at a time, and Spark sums them. Splitting and pruning follow MLlib's rules and the result is a
standard MLlib model; only the random sampling differs.

Histogram cells are complex numbers, so one addition updates both the row count (real) and the target sum (imaginary).
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row

from modelwatch.config import SEED
from modelwatch.runtime import (
    checkpoint,
    run_concurrently,
    records_to_dataframe,
    new_shared_path,
)
from modelwatch.schemas import LABEL_COLUMN
from modelwatch.storage.files import get_fs_and_path

BINS = 32
# Beyond this depth, the histograms are larger than the rows they summarize.
MAX_DEPTH = 12
# Up to this many rows, a single task grows every level locally instead of emitting histograms for aggregation.
ROWS_GROWN_IN_TASK = 1_000_000
_THRESHOLD_SAMPLE_ROWS = 10_000
_ROWS_PER_BLOCK = 50_000
_MAX_ROWS_PER_TASK = 4_000_000
# Near the root, comparing whole columns per node is cheaper than looking up each row's split feature.
_SHALLOW_LEVELS = 5
_NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("cut", "u1"),
        ("left", "i4"),
        ("gain", "f8"),
        ("total", "c16"),
        ("depth", "u1"),
    ]
)


@dataclass(frozen=True)
class Block:
    """A block of rows, with ``bins`` shaped (features, rows). ``number`` seeds sampling independently of the task."""

    number: int
    labels: np.ndarray
    bins: np.ndarray
    margins: np.ndarray | None = None
    targets: np.ndarray | None = None


@dataclass(frozen=True)
class BinnedRows:
    """The binned training set. A feature value's bin index is the number of ``thresholds`` it exceeds."""

    thresholds: Sequence[np.ndarray]
    packed: DataFrame
    row_count: int

    @classmethod
    def of(cls, vectors: DataFrame, row_count: int) -> BinnedRows:
        """Bin the features using thresholds computed from a sample of about 10,000 rows, as in MLlib."""
        sample = _vectors_to_arrays(
            vectors.sample(min(1.0, _THRESHOLD_SAMPLE_ROWS / row_count), SEED)
        ).collect()
        thresholds = [
            _compute_bin_thresholds(values)
            for values in np.array([row.features for row in sample]).T
        ]
        return cls.by(thresholds, vectors, row_count)

    @classmethod
    def by(
        cls, thresholds: Sequence[np.ndarray], vectors: DataFrame, row_count: int
    ) -> BinnedRows:
        packed = _vectors_to_arrays(vectors).mapInArrow(
            partial(_pack, thresholds), "number bigint, cells binary"
        )
        return cls(thresholds, checkpoint(packed), row_count)

    @property
    def fit_one_task(self) -> bool:
        return self.row_count <= ROWS_GROWN_IN_TASK

    def paired_with(self, items: RDD) -> RDD[tuple[Any, Block]]:
        """Return the Cartesian product of items and blocks, with one task per item partition if ``fit_one_task``."""
        packed = self.packed.coalesce(math.ceil(self.row_count / ROWS_GROWN_IN_TASK))
        width = len(self.thresholds)
        return items.cartesian(packed.rdd).mapValues(partial(_unpack, width))

    def blocks(self, min_rows_per_task: int = 1) -> RDD[Block]:
        """Return the blocks in the fewest partitions that use all cores, since each task emits its own histograms."""
        num_cores = self.packed.sparkSession.sparkContext.defaultParallelism
        num_partitions = num_cores * math.ceil(
            self.row_count / num_cores / _MAX_ROWS_PER_TASK
        )
        num_partitions = min(
            num_partitions, max(1, self.row_count // min_rows_per_task)
        )
        return self.packed.coalesce(num_partitions).rdd.map(
            partial(_unpack, len(self.thresholds))
        )


def _vectors_to_arrays(vectors: DataFrame) -> DataFrame:
    return vectors.select(LABEL_COLUMN, vector_to_array("features").alias("features"))


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values: all if they fit, else those giving roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= BINS:
        return midpoints
    thresholds = []
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(thresholds) + 1) * len(values) / BINS
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
    return np.array(thresholds)


def _pack(
    thresholds: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = []
    for batch in batches:
        values = batch["features"].flatten().to_numpy().reshape(-1, len(thresholds))
        if not np.isfinite(values).all():
            raise ValueError("features must be finite")
        chunks.append(
            np.array(
                [
                    batch[LABEL_COLUMN].to_numpy(),
                    *map(np.searchsorted, thresholds, values.T),
                ],
                np.uint8,
            )
        )
    if chunks:
        cells = np.hstack(chunks)
        first_id = TaskContext.get().partitionId() << 16
        for block_id, block in enumerate(
            np.array_split(cells, math.ceil(cells.shape[1] / _ROWS_PER_BLOCK), 1),
            first_id,
        ):
            yield pa.RecordBatch.from_pydict(
                {"number": [block_id], "cells": [block.tobytes()]}
            )


def _unpack(width: int, packed: Row) -> Block:
    cells = np.frombuffer(packed.cells, np.uint8).reshape(width + 1, -1)
    return Block(packed.number, cells[0], cells[1:])


def features_per_node(strategy: str, width: int) -> int:
    """Return how many of the ``width`` features each node considers under MLlib's ``featureSubsetStrategy``."""
    subset_sizes = {
        "all": width,
        "sqrt": math.sqrt(width),
        "log2": math.log2(width),
        "onethird": width / 3,
    }
    if strategy in subset_sizes:
        return max(1, math.ceil(subset_sizes[strategy]))
    return (
        min(int(strategy), width)
        if strategy.isdigit()
        else math.ceil(float(strategy) * width)
    )


def leaves(first: int, totals: Sequence[complex], depth: int) -> np.ndarray:
    nodes = np.zeros(len(totals), _NODE_DTYPE)
    nodes["left"], nodes["cut"], nodes["total"], nodes["depth"] = (
        first + np.arange(len(totals)),
        BINS,
        totals,
        depth,
    )
    return nodes


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as a node array in breadth-first order.

    Bins up to and including ``cut`` go to node ``left``, the rest to ``left + 1``; a leaf points to itself.
    Nodes from ``first_open`` onward can still be split. For an independently grown subtree, ``root`` is the index
    of its root in the full tree.
    """

    seed: int
    number: int
    nodes: np.ndarray = field(default_factory=partial(leaves, 0, [0], 0))
    first_open: int = 0
    depth: int = 0
    root: int = 0

    def random(self, block: Block | None = None) -> np.random.Generator:
        """Return a seeded RNG for sampling rows of ``block`` or, if omitted, features at the current level."""
        stream_key = (1, block.number) if block else (2 + self.root, self.depth)
        return np.random.default_rng([self.seed % 2**64, self.number, *stream_key])

    def candidates(self, width: int, count: int) -> np.ndarray:
        """Sample the candidate split features for each node."""
        return np.sort(
            self.random().random((len(self.nodes), width)).argsort()[:, :count]
        )

    def reached(self, bins: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf node index for each of ``rows``, or for all rows if omitted."""
        feature, cut, left = (
            self.nodes[name].astype(np.intp) for name in ("feature", "cut", "left")
        )
        node_ids = np.zeros(bins.shape[1], np.uint8)
        for node in np.flatnonzero(
            (self.nodes["depth"] < _SHALLOW_LEVELS) & (cut < BINS)
        ).tolist():
            step = (bins[feature[node]] > int(cut[node])).view(np.uint8)
            step += int(left[node]) - node
            step *= (node_ids == node).view(np.uint8)
            node_ids += step
        node_ids = (node_ids if rows is None else node_ids.take(rows)).astype(np.intp)
        feature_offsets = feature * bins.shape[1]
        cut = cut.astype(np.uint8)
        for _ in range(_SHALLOW_LEVELS, self.depth):
            flat_idx = feature_offsets.take(node_ids)
            flat_idx += np.arange(len(node_ids)) if rows is None else rows
            node_ids = left.take(node_ids) + (bins.take(flat_idx) > cut.take(node_ids))
        return node_ids

    def grown(
        self, histograms: np.ndarray, candidates: np.ndarray, min_leaf_size: int
    ) -> Tree:
        """Split each open node by maximum variance reduction. ``histograms`` is indexed by (node, candidate, bin)."""
        left = histograms.cumsum(axis=2)
        totals = left[:, 0, -1:]
        left = left.reshape(-1, candidates.shape[1] * BINS)
        right = totals - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                (left.imag / left.real - right.imag / right.real) ** 2
                * left.real
                * right.real
                / totals.real**2
            )
        gains[np.minimum(left.real, right.real) < min_leaf_size] = 0
        to_split = np.flatnonzero(gains.max(axis=1) > 0)
        best = gains.argmax(axis=1)[to_split]
        parents = to_split + self.first_open
        nodes = self.nodes.copy()
        nodes["total"][self.first_open :] = totals[:, 0]
        nodes["feature"][parents], nodes["cut"][parents] = (
            candidates[parents, best // BINS],
            best % BINS,
        )
        nodes["left"][parents], nodes["gain"][parents] = (
            len(nodes) + 2 * np.arange(len(to_split)),
            gains[to_split, best],
        )
        child_totals = np.column_stack(
            [left[to_split, best], right[to_split, best]]
        ).ravel()
        children = leaves(len(nodes), child_totals, self.depth + 1)
        return replace(
            self,
            nodes=np.concatenate([nodes, children]),
            first_open=len(nodes),
            depth=self.depth + 1,
        )

    def pruned(self, predictions: np.ndarray) -> Tree:
        """Collapse subtrees whose leaves all have the same prediction, given per-node ``predictions``."""
        nodes = self.nodes.copy()
        keep_mask = np.ones(len(self.nodes), bool)
        for depth in reversed(range(self.depth)):
            is_leaf = nodes["cut"] == BINS
            parents = np.flatnonzero((nodes["depth"] == depth) & ~is_leaf)
            left = nodes["left"][parents]
            is_redundant = (
                is_leaf[left]
                & is_leaf[left + 1]
                & (predictions[left] == predictions[left + 1])
            )
            keep_mask[left[is_redundant]] = keep_mask[left[is_redundant] + 1] = False
            (
                nodes["cut"][parents[is_redundant]],
                nodes["left"][parents[is_redundant]],
            ) = (BINS, parents[is_redundant])
        nodes["left"] = keep_mask.cumsum()[nodes["left"]] - 1
        return replace(self, nodes=nodes[keep_mask], first_open=int(keep_mask.sum()))


@dataclass(frozen=True)
class EnsembleFormat:
    """An MLlib ensemble's save format. ``figures`` is SQL for node statistics over ``size``, ``sum`` and ``gain``."""

    model_class: type[Model]
    tree_class: str
    figures: str

    def model(
        self,
        estimator: Estimator,
        rows: BinnedRows,
        trees: Sequence[Tree],
        weights: Sequence[float],
    ) -> Model:
        """Convert the trees to the estimator's model via temporary files, as MLlib only loads trees from files."""
        spark = rows.packed.sparkSession
        ensemble_class = f"classification.{self.model_class.__name__}"
        params = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        base_meta = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            "defaultParamMap": {},
        }
        base_meta |= {
            "numFeatures": len(rows.thresholds),
            "numClasses": 2,
            "numTrees": len(trees),
        }

        def build_metadata(
            name: str, param_map: Mapping[str, object]
        ) -> dict[str, str]:
            return {
                "metadata": json.dumps(
                    {
                        **base_meta,
                        "class": f"org.apache.spark.ml.{name}",
                        "paramMap": param_map,
                    }
                )
            }

        model_metadata = records_to_dataframe(
            spark, [build_metadata(ensemble_class, params)], "metadata string"
        )
        entries = (
            {"treeID": i, "weights": w, **build_metadata(self.tree_class, {})}
            for i, w in enumerate(weights)
        )
        trees_metadata = records_to_dataframe(
            spark, entries, "treeID int, metadata string, weights double"
        )
        padded_thresholds = np.array(
            [np.pad(edges, (0, BINS + 1 - len(edges))) for edges in rows.thresholds]
        )
        nodes = spark.createDataFrame(
            pa.concat_tables(_node_table(tree, padded_thresholds) for tree in trees)
        ).selectExpr(
            "int(tree) as treeID",
            f"""struct(int(id) as id, {self.figures}, bigint(size) as rawCount,
                if(leaf, -1, child) as leftChild, if(leaf, -1, child + 1) as rightChild,
                struct(if(leaf, -1, feature) as featureIndex,
                    if(leaf, array(), array(threshold)) as leftCategoriesOrThreshold, -1 as numCategories) as split
            ) as nodeData""",
        )
        temp_dir = new_shared_path(spark)
        file_system, temp_path = get_fs_and_path(spark, temp_dir)
        try:
            run_concurrently(
                spark,
                lambda: model_metadata.coalesce(1).write.text(f"{temp_dir}/metadata"),
                lambda: trees_metadata.coalesce(1).write.parquet(
                    f"{temp_dir}/treesMetadata"
                ),
                lambda: nodes.write.parquet(f"{temp_dir}/data"),
            )
            return self.model_class.load(temp_dir)
        finally:
            file_system.delete(temp_path, True)


def _node_table(tree: Tree, padded_thresholds: np.ndarray) -> pa.Table:
    nodes = tree.nodes
    columns = {
        "tree": np.full(len(nodes), tree.number),
        "id": np.arange(len(nodes)),
        "size": nodes["total"].real,
        "sum": nodes["total"].imag,
        "gain": nodes["gain"],
        "leaf": nodes["cut"] == BINS,
        "child": nodes["left"],
        "feature": nodes["feature"],
        "threshold": padded_thresholds[nodes["feature"], nodes["cut"]],
    }
    return pa.table({name: values.copy() for name, values in columns.items()})
