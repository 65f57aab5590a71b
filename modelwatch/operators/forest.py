"""Random forests on binned data. Histograms are built per partition, then reduced by tree to choose splits."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelwatch.functions.columns import quoted
from modelwatch.operators.binned_trees import (
    BINS,
    BinnedRows,
    Block,
    EnsembleFormat,
    Tree,
    features_per_node,
)

_CELLS_PER_PASS = 2**23
_BATCHES_PER_SCORING_BLOCK = 5
_PACKED_COUNT_UNIT = np.int64(2**32)
# Poisson(1) quantile table that maps 16 random bits to a row's bootstrap sample count.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
# For binary labels, the Gini impurity is twice the label variance.
_MODEL_FORMAT = EnsembleFormat(
    RandomForestClassificationModel,
    "classification.DecisionTreeClassificationModel",
    "double(2 * sum > size) as prediction, 2 * sum * (size - sum) / greatest(size * size, 1) as impurity, "
    "array(size - sum, sum) as impurityStats, if(leaf, -1, 2 * gain) as gain",
)


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. Each node considers ``count`` of the ``width`` features as split candidates."""

    width: int
    count: int
    depth: int
    min_leaf: int
    bootstrap: bool

    @classmethod
    def of(cls, estimator: RandomForestClassifier, rows: BinnedRows) -> TreeParams:
        num_features = len(rows.thresholds)
        auto_strategy = "sqrt" if estimator.getNumTrees() > 1 else "all"
        subset_size = features_per_node(
            estimator.getFeatureSubsetStrategy().lower().replace("auto", auto_strategy),
            num_features,
        )
        return cls(
            num_features,
            subset_size,
            estimator.getMaxDepth(),
            estimator.getMinInstancesPerNode(),
            estimator.getBootstrap(),
        )

    def trees_per_pass(self, depth: int) -> int:
        return max(1, _CELLS_PER_PASS // (2 ** (depth - 1) * self.count * BINS))


@dataclass(frozen=True)
class Forest:
    """A fitted forest that scores rows in vectorized blocks, unlike MLlib's row-by-row traversal."""

    thresholds: Sequence[np.ndarray]
    trees: Sequence[Tree]

    def probability(self, features: Sequence[str]) -> Column:
        """Return the churn probability, exactly matching the equivalent MLlib model."""

        @F.arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            totals = [tree.nodes["total"] for tree in self.trees]
            probs_by_tree = [
                np.column_stack([t.real - t.imag, t.imag])
                / np.maximum(t.real, 1)[:, None]
                for t in totals
            ]
            while chunk := list(islice(batches, _BATCHES_PER_SCORING_BLOCK)):
                values = (
                    pa.concat_arrays(chunk)
                    .flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(-1, len(features))
                )
                if np.isnan(values).any():
                    raise ValueError("features must not be missing")
                bins = np.array(
                    list(map(np.searchsorted, self.thresholds, values.T)), np.uint8
                )
                votes = np.zeros((len(values), 2))
                for tree, node_probs in zip(self.trees, probs_by_tree):
                    votes += node_probs.take(tree.reached(bins), axis=0)
                yield pa.array(votes[:, 1] / votes.sum(axis=1))

        return score_batches(
            F.array(*(F.col(quoted(name)).cast("double") for name in features))
        )


def fit(
    estimator: RandomForestClassifier, rows: BinnedRows
) -> tuple[RandomForestClassificationModel, Forest]:
    """Fit the forest one level per pass, batching as many trees as the histogram size limit allows."""
    params = TreeParams.of(estimator, rows)
    num_trees = estimator.getNumTrees()
    batch_size = params.trees_per_pass(params.depth)
    blocks = rows.blocks().persist(StorageLevel.MEMORY_AND_DISK)
    forest = []
    try:
        for start in range(0, num_trees, batch_size):
            trees = {
                tree_id: Tree(estimator.getSeed(), tree_id)
                for tree_id in range(num_trees)[start : start + batch_size]
            }
            for _ in range(params.depth):
                trees = grow_next_level(trees, params, blocks)
            forest += map(pruned, trees.values())
    finally:
        blocks.unpersist()
    return _MODEL_FORMAT.model(estimator, rows, forest, [1.0] * num_trees), Forest(
        rows.thresholds, forest
    )


def grow_next_level(
    trees: Mapping[int, Tree], rules: TreeParams, blocks: RDD[Block]
) -> dict[int, Tree]:
    histograms_rdd = blocks.mapPartitions(
        partial(_build_histograms, trees, rules)
    ).reduceByKey(np.add, blocks.getNumPartitions())
    return dict(sorted(histograms_rdd.map(partial(_grow_tree, trees, rules)).collect()))


def pruned(tree: Tree) -> Tree:
    return tree.pruned(2 * tree.nodes["total"].imag > tree.nodes["total"].real)


def _build_histograms(
    trees: Mapping[int, Tree], rules: TreeParams, in_task: Iterator[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    blocks, subset_size = list(in_task), rules.count
    for tree_id, tree in trees.items():
        candidates = tree.candidates(rules.width, subset_size).T.copy()
        histograms = np.zeros((subset_size, len(tree.nodes) * BINS), np.int64)
        for block in blocks:
            row_indices, packed_stats = sample_rows_for_tree(
                tree, block, rules.bootstrap
            )
            node_ids = tree.reached(block.bins, row_indices)
            node_offsets = node_ids * BINS
            for histogram, feature_offsets in zip(
                histograms, candidates * len(block.labels)
            ):
                flat_indices = feature_offsets.take(node_ids)
                flat_indices += row_indices
                np.add.at(
                    histogram,
                    np.add(
                        node_offsets, block.bins.take(flat_indices), out=flat_indices
                    ),
                    packed_stats,
                )
        counts, label_sums = unpack_counts_and_sums(
            histograms.reshape(subset_size, -1, BINS)[:, tree.first_open :].swapaxes(
                0, 1
            )
        )
        yield tree_id, counts + 1j * label_sums


def sample_rows_for_tree(
    tree: Tree, block: Block, bootstrap: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the tree's training rows and their packed statistics.

    Each packed value holds the sample count in the upper 32 bits and the label sum in the lower 32 bits.
    """
    if not bootstrap:
        return np.arange(len(block.labels)), block.labels + _PACKED_COUNT_UNIT
    sample_counts = _POISSON_LOOKUP.take(
        tree.random(block).integers(2**16, size=len(block.labels), dtype=np.uint16)
    )
    row_indices = np.flatnonzero(sample_counts > 0)
    return row_indices, (
        block.labels.take(row_indices) + _PACKED_COUNT_UNIT
    ) * sample_counts.take(row_indices)


def unpack_counts_and_sums(packed_stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (packed_stats >> 32).astype(float), (
        packed_stats & (_PACKED_COUNT_UNIT - 1)
    ).astype(float)


def _grow_tree(
    trees: Mapping[int, Tree], rules: TreeParams, summed: tuple[int, np.ndarray]
) -> tuple[int, Tree]:
    tree_id, histograms = summed
    return tree_id, trees[tree_id].grown(
        histograms, trees[tree_id].candidates(rules.width, rules.count), rules.min_leaf
    )
