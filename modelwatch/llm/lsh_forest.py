"""LSH Forest: prefix tries over MinHash signatures for generating candidate pairs of similar sets.

In each tree, a set's label is a sequence of its MinHash values. Two sets with Jaccard similarity s share a
prefix of length d with probability s**d, so the number of trees in which they collide is binomial.

Every set starts at the longest prefix that can reach the target recall and independently backs off to shorter
prefixes as needed. An oversized node usually reflects a shared passage, and comparing all of its sets would be
wasted quadratic work. With a shorter prefix, a true match collides in enough trees that a few can be skipped, so
a set backs off until it meets the target without its oversized nodes. If no level allows that, the set is treated
as a real member of the large cluster and is assigned to those nodes. Nodes are never truncated, so the recall
guarantee holds for every set.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelwatch.functions.columns import make_struct
from modelwatch.llm.groups import join_groups, bloom_filter_rows
from modelwatch.llm.texts import splitmix64, slice_by_offsets
from modelwatch.runtime import Materializer

_PREFIX_LEVELS = 3
_DIGIT_BITS = 6
_MAX_PREFIX_LENGTH = 16
_CACHED_ELEMENTS = 2**16


@dataclass(frozen=True)
class LSHForest:
    """LSH Forest in which sets with similarity >= ``threshold`` share a node with probability >= ``target_recall``.

    More ``trees`` allow longer prefixes and so fewer false positives. A node with over ``crowd`` sets is oversized.
    """

    threshold: float = 0.8
    target_recall: float = 0.999
    trees: int = 32
    crowd: int = 256

    def __post_init__(self):
        if (
            not (0 < self.threshold <= 1 and 0 < self.target_recall < 1)
            or self.spare_trees(1) < 0
        ):
            raise ValueError(
                f"{self.trees} trees cannot reach recall {self.target_recall} at {self.threshold}"
            )

    def spare_trees(self, depth: int) -> int:
        """Return how many arbitrary trees can be skipped at ``depth`` within the recall target; -1 if unreachable."""
        p, n = self.threshold**depth, self.trees
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return (
            sum(
                miss_prob <= (1 - self.target_recall) / _PREFIX_LEVELS
                for miss_prob in accumulate(binomial_pmf)
            )
            - 1
        )

    @property
    def depths(self) -> list[int]:
        """The prefix lengths available for backoff, longest first."""
        return [
            depth
            for depth in range(_MAX_PREFIX_LENGTH, 0, -1)
            if self.spare_trees(depth) >= 0
        ][:_PREFIX_LEVELS]

    def labels(self, element_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a (sets, trees) array of labels from the 64-bit element hashes of non-empty sets.

        A label is an integer that sorts in the same order as its trie path. The high bits hash the tree index and
        the path up to the shortest prefix, and each deeper level appends one lower-order digit.
        """
        max_depth = self.depths[0]
        min_depth = self.depths[-1]
        multipliers = splitmix64(np.arange(max_depth * self.trees)).astype(
            np.uint32
        ) | np.uint32(1)
        signatures = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
        for batch in slice_by_offsets(offsets, _CACHED_ELEMENTS):
            values = element_hashes[offsets[batch.start] : offsets[batch.stop]].astype(
                np.uint32
            )
            starts = offsets[batch] - offsets[batch.start]
            permuted = np.empty_like(values)
            for row, multiplier in enumerate(multipliers):
                signatures[row, batch] = np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )

        labels = splitmix64(np.arange(self.trees))[:, None]
        for depth, minhashes in enumerate(
            signatures.reshape(max_depth, self.trees, -1), 1
        ):
            labels = (
                splitmix64(labels ^ minhashes)
                if depth <= min_depth
                else labels << _DIGIT_BITS | splitmix64(minhashes) >> 64 - _DIGIT_BITS
            )
        return labels.T.astype(np.int64)


def find_candidate_nodes(
    forest: LSHForest, sets_df: DataFrame, store: Materializer
) -> DataFrame:
    """Return (``node``, ``member``) rows of sets to compare, from a materialized table of ``member`` and ``labels``."""
    leaves_df = _leaves_with_sizes(forest, sets_df, store)
    levels = range(len(forest.depths))
    oversized_counts = [
        F.count_if(F.col("sizes")[level] > forest.crowd).over(
            Window.partitionBy("member")
        )
        for level in levels
    ]
    eligible_levels = [
        F.when(oversized_counts[level] <= forest.spare_trees(depth), level)
        for level, depth in enumerate(forest.depths)
    ]
    backoff_df = store(leaves_df.withColumn("stops_at", F.coalesce(*eligible_levels)))

    path = (
        make_struct(
            level=level,
            node=F.xxhash64(F.lit(level), _prefix(level)),
            size=F.col("sizes")[level],
        )
        for level in levels
    )
    memberships_df = backoff_df.select(
        "member", "stops_at", F.inline(F.array(*path))
    ).filter("size > 1")
    within_limit = F.col("size") <= forest.crowd
    leaf_nodes_df = memberships_df.filter(
        (F.col("level") == 0) & (within_limit | F.isnull("stops_at"))
    )
    # A set that backed off must be compared with every set under its nodes, regardless of their own backoff levels.
    ancestors_df = memberships_df.filter((F.col("level") > 0) & within_limit)
    active_nodes_df = store(ancestors_df.filter("level = stops_at").select("node"))
    return leaf_nodes_df.unionByName(
        ancestors_df.join(active_nodes_df, "node", "left_semi")
    ).select("node", "member")


def _leaves_with_sizes(
    forest: LSHForest, sets_df: DataFrame, store: Materializer
) -> DataFrame:
    """Return each label whose shortest prefix is shared, with the node ``sizes`` from its leaf up to that prefix."""
    levels = range(len(forest.depths))
    leaves_df = sets_df.select("member", F.explode("labels").alias("label")).withColumn(
        "branch", _prefix(levels[-1])
    )
    shared_branches_df = store(
        leaves_df.groupBy("branch").count().filter("count > 1").select("branch")
    )
    leaves_df = store(
        bloom_filter_rows(leaves_df, shared_branches_df, "branch").drop("branch")
    )

    # Pre-aggregate by label so each window partition has at most 64**2 rows, however many sets the branch holds.
    branch_window = Window.partitionBy("branch")
    sizes = F.array(
        *(
            F.sum("size").over(branch_window.orderBy(_prefix(level)).rangeBetween(0, 0))
            for level in levels
        )
    )
    tries_df = (
        leaves_df.groupBy("label")
        .agg(F.count("*").alias("size"))
        .withColumn("branch", _prefix(levels[-1]))
    )
    tries_df = store(
        tries_df.select("label", "size", sizes.alias("sizes")).filter(
            F.element_at("sizes", -1) > 1
        )
    )
    return join_groups(
        leaves_df, tries_df, ["label"], "inner", spread_by=F.col("member")
    ).drop("size")


def _prefix(levels_up: int) -> Column:
    return F.shiftright("label", _DIGIT_BITS * levels_up)
