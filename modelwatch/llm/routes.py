"""Route candidate texts to blocks so that comparisons run in tasks of bounded size.

Texts are partitioned into blocks. A text's route consists of the ``root`` that its blocks belong to, its own block
(``part``), and the blocks it must be compared with (``visited``).

The functions take ``texts_df`` (key, member, digest, bytes, copies) and the LSH Forest's ``memberships_df`` (node,
member, the node's smallest member as ``hub``, and the node's ``size``).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelwatch.llm.components import connected_components
from modelwatch.llm.groups import join_groups
from modelwatch.runtime import Materializer

_PASSTHROUGH_COLUMNS = ("key", "member", "copies")
_NO_CORE = -1
_PIVOT_PART = -1


class BlockLimit(NamedTuple):
    """Approximate maximum block size in ``texts`` or ``bytes``, whichever is reached first."""

    texts: int
    bytes: int


def build_pivot_routes(
    texts_df: DataFrame,
    memberships_df: DataFrame,
    limit: BlockLimit,
    store: Materializer,
) -> DataFrame:
    """Build routes that compare every text in ``memberships_df`` with one pivot, which is also the ``root``.

    A node's pivot is its most central text: the one with the largest total node size across all trees. Each text
    is assigned to the most frequent pivot among its nodes.
    """
    centrality_df = memberships_df.withColumn(
        "company", F.sum("size").over(Window.partitionBy("member"))
    ).join(texts_df, "member")
    pivots_df = store(
        centrality_df.groupBy("node", "size").agg(
            F.max(F.struct("company", "digest", "member")).alias("pivot")
        )
    )
    assignments_df = (
        join_groups(
            memberships_df.select("node", "member"),
            pivots_df,
            ["node"],
            "inner",
            spread_by=F.col("member"),
        )
        .groupBy("member", "pivot")
        .count()
        .groupBy("member")
        .agg(F.max_by("pivot.member", F.struct("count", "pivot")).alias("root"))
    )
    blocks_df = _assign_blocks(
        texts_df.join(assignments_df, "member"), ["root"], limit, store
    )
    pivot_targets_df = blocks_df.groupBy(F.col("root").alias("member")).agg(
        F.collect_set("part").alias("visited")
    )
    return blocks_df.selectExpr(
        *_PASSTHROUGH_COLUMNS, "root", "part", f"array({_PIVOT_PART}L) AS visited"
    ).unionByName(
        pivot_targets_df.join(texts_df, "member").selectExpr(
            *_PASSTHROUGH_COLUMNS,
            "member AS root",
            f"{_PIVOT_PART}L AS part",
            "visited",
        )
    )


def build_candidate_routes(
    texts_df: DataFrame,
    memberships_df: DataFrame,
    limit: BlockLimit,
    store: Materializer,
    cores_df: DataFrame | None = None,
) -> DataFrame:
    """Build routes that compare each pair of texts in a node once, unless they share a ``core`` in ``cores_df``.

    The ``root`` identifies a connected component: all texts linked through shared nodes.
    """
    components_df = connected_components(memberships_df.select("member", "hub"), store)
    components_df = components_df.unionByName(
        components_df.select(F.col("root").alias("member"), "root").distinct()
    )
    candidates_df = texts_df.join(components_df, "member")
    if cores_df is None:
        candidates_df = candidates_df.withColumn("core", F.lit(_NO_CORE))
    else:
        candidates_df = candidates_df.join(cores_df, "member", "left").fillna(
            _NO_CORE, "core"
        )
    blocks_df = _assign_blocks(
        candidates_df, ["root", "core"], limit, store
    ).withColumn("part", F.xxhash64("core", "part"))

    single_block_df = blocks_df.filter(
        f"NOT scattered AND core = {_NO_CORE}"
    ).withColumn("visited", F.array("part"))
    multi_block_df = blocks_df.filter("scattered")
    targets_df = _find_candidate_blocks(
        memberships_df.join(multi_block_df, "member").select(
            "node", "member", "core", "part"
        ),
        store,
    )
    return single_block_df.unionByName(
        multi_block_df.join(targets_df, "member")
    ).select(*_PASSTHROUGH_COLUMNS, "root", "part", "visited")


def _assign_blocks(
    texts_df: DataFrame,
    group_keys: Sequence[str],
    limit: BlockLimit,
    store: Materializer,
) -> DataFrame:
    """Hash-partition each group into blocks (``part``) and flag roots that span multiple blocks as ``scattered``."""
    texts_df = store(texts_df)
    num_blocks = F.ceil(
        F.greatest(F.count("*") / limit.texts, F.sum("bytes") / limit.bytes)
    )
    groups_df = texts_df.groupBy(*group_keys).agg(
        F.count("*").alias("size"), num_blocks.alias("parts")
    )
    groups_df = store(
        groups_df.withColumn(
            "scattered", F.sum("parts").over(Window.partitionBy("root")) > 1
        )
    )
    joined_df = join_groups(
        texts_df, groups_df, group_keys, "inner", spread_by=F.col("member")
    )
    return store(
        joined_df.select(
            *_PASSTHROUGH_COLUMNS,
            *group_keys,
            "scattered",
            F.pmod(F.xxhash64("digest"), "parts").alias("part"),
        )
    )


def _find_candidate_blocks(memberships_df: DataFrame, store: Materializer) -> DataFrame:
    """Return, for each ``member``, the blocks outside its core that contain a text it shares a node with.

    The self-join runs on aggregated block lists per node rather than on individual members.
    """
    node_blocks_df = memberships_df.groupBy("node", "core").agg(
        F.count("*").alias("size"), F.collect_set("part").alias("parts")
    )
    other_cores_df = node_blocks_df.selectExpr("node", "core AS other_core", "parts")
    core_pairs_df = (
        node_blocks_df.drop("parts")
        .join(other_cores_df, "node")
        .filter(f"core != other_core OR core = {_NO_CORE}")
    )
    distinct_blocks = F.array_distinct(F.flatten(F.collect_list("parts")))
    targets_df = store(
        core_pairs_df.groupBy("node", "core", "size").agg(
            distinct_blocks.alias("parts")
        )
    )
    member_targets_df = join_groups(
        memberships_df, targets_df, ["node", "core"], "inner", spread_by=F.col("member")
    )
    return member_targets_df.groupBy("member").agg(distinct_blocks.alias("visited"))
