"""Jaccard similarity join on word n-grams, with LSH forest candidate generation and exact verification.

Texts are lowercased and split on whitespace. A text shorter than the shingle size becomes a single shingle,
so null, empty and blank texts are duplicates of each other. Texts are never truncated.

Exact duplicates (identical word sequences) are collapsed first. Each connected component of LSH candidates
is then split into blocks of bounded size. A task processes a tile: one block against itself, or the texts of
two blocks that share an LSH node, compared by a matrix product over their shingles. As a result, a text is
usually shuffled once, no pair is compared twice, and large near-duplicate clusters span many tasks.

When a node is larger than a block, its texts are first compared with a central pivot text. Those close to it
form a core that needs no pairwise comparison: Jaccard distance obeys the triangle inequality, so two texts
within half the maximum distance of the pivot are linked. If only clusters are needed, a link to the pivot is
enough. The cost of a page repeated with small changes is therefore linear rather than quadratic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwatch.functions.columns import quoted
from modelwatch.llm.components import connected_components
from modelwatch.llm.groups import (
    join_groups,
    keep_representatives,
    row_key,
    bloom_filter_rows,
)
from modelwatch.llm.lsh_forest import LSHForest, find_candidate_nodes
from modelwatch.llm.routes import BlockLimit, build_candidate_routes, build_pivot_routes
from modelwatch.llm.texts import (
    lengths_to_offsets,
    apply_in_slices,
    unflatten_bytes,
    distinct_per_segment,
    hash_values,
    to_list_array,
    splitmix64,
    segment_ids,
    segment_positions,
    split_words,
    sanitize_text,
)
from modelwatch.runtime import Materializer, materialize, scratch_tables

_COLUMN_BATCH_SIZE = 4096
_LINK_SUMMARY_SCHEMA = "member long, root long, partners long"


@dataclass(frozen=True)
class Similarity:
    """Similarity join settings. Blocks are capped at about ``block_texts`` texts or ``block_bytes``, whichever comes first."""

    shingle_words: int = 5
    forest: LSHForest = LSHForest()
    block_texts: int = 512
    block_bytes: int = 2 * 1024**2

    @property
    def block_limit(self) -> BlockLimit:
        return BlockLimit(self.block_texts, self.block_bytes)


class SimilarPairs(NamedTuple):
    """``pairs`` (left_id, right_id, jaccard) of representatives, and each document's representative_id."""

    pairs: DataFrame
    membership: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Return one row per document with its id, ``class_id``, ``n_links``, ``class_size`` and ``kept``.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact duplicates and identical
    rows. Clusters are the connected components of these links. ``class_id`` is the cluster's smallest document id
    (nulls last), and exactly one row with that id is kept. Other columns are ignored, and empty input produces an
    empty result.
    """
    decisions = _resolve_duplicates(
        _select_key_and_text(docs, id_column, text_column), similarity, count_links=True
    )
    id_columns = F.col("key.id").alias(id_column), F.col("winner.id").alias("class_id")
    return decisions.select(*id_columns, "n_links", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` keeps, with all columns unchanged."""
    decisions = _resolve_duplicates(
        _select_key_and_text(docs, id_column, text_column),
        similarity,
        count_links=False,
    )
    return keep_representatives(docs, row_key(id_column, text_column), decisions)


def find_similar_pairs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    similarity: Similarity = Similarity(),
) -> SimilarPairs:
    """Return the pairs that ``cluster_near_duplicates`` links. Exact duplicates are represented by their smallest id."""

    def build_pair_table(
        tile: pa.Table, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
    ) -> pa.Table:
        ids = tile.flatten()["key.id"]
        return pa.table(
            {"one": ids.take(left), "other": ids.take(right), "jaccard": jaccard}
        )

    docs = _select_key_and_text(docs, id_column, text_column)
    id_type = docs.schema["key"].dataType["id"].dataType.simpleString()
    with scratch_tables(docs.sparkSession) as store:
        rows, texts = _distinct_texts(docs, similarity, store)
        routes = build_candidate_routes(
            _select_text_metadata(texts),
            _find_candidate_groups(texts, similarity, store),
            similarity.block_limit,
            store,
        )
        links = _verify(
            docs,
            store(routes),
            similarity,
            build_pair_table,
            f"one {id_type}, other {id_type}, jaccard double",
        )
        sorted_ids = F.array_sort(F.array("one", "other"))
        pairs = links.select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
        )
        members = join_groups(rows, texts, ["digest"], "inner", spread_by=F.col("row"))
        id_columns = F.col("key.id").alias(id_column), F.col("first.key.id").alias(
            "representative_id"
        )
        return SimilarPairs(
            materialize(pairs), materialize(members.select(*id_columns))
        )


def _select_key_and_text(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return docs.select(
        row_key(id_column, text_column).alias("key"),
        sanitize_text(quoted(text_column)).alias("text"),
    )


def _resolve_duplicates(
    docs: DataFrame, similarity: Similarity, *, count_links: bool
) -> DataFrame:
    threshold = similarity.forest.threshold
    with scratch_tables(docs.sparkSession) as store:
        rows, texts = _distinct_texts(docs, similarity, store)
        links = _find_links(
            docs,
            texts,
            similarity,
            (1 + threshold) / 2 if count_links else threshold,
            store,
        )
        link_counts = links.groupBy("member").agg(F.sum("partners").alias("partners"))
        texts = store(
            texts.select("member", "digest", "first", F.col("size").alias("copies"))
            .join(link_counts, "member", "left")
            .join(
                connected_components(links.select("member", "root"), store),
                "member",
                "left",
            )
            .withColumn("root", F.coalesce("root", "member"))
        )
        clusters = store(
            texts.groupBy("root").agg(
                F.min("first").alias("winner"), F.sum("copies").alias("size")
            )
        )
        clustered_texts = join_groups(
            texts, clusters, ["root"], "inner", spread_by=F.col("member")
        ).selectExpr(
            "digest",
            "winner",
            "size AS class_size",
            "copies - 1 + coalesce(partners, 0) AS n_links",
            "copies AS size",
        )
        decisions = join_groups(
            rows, store(clustered_texts), ["digest"], "inner", spread_by=F.col("row")
        )
        count_columns = ["n_links", "class_size"] if count_links else []
        return materialize(
            decisions.selectExpr(
                "key",
                "winner.key AS winner",
                *count_columns,
                "winner.row = row AS kept",
            )
        )


def _distinct_texts(
    docs: DataFrame, similarity: Similarity, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with a 128-bit digest of their words, and a ``member`` id with LSH labels per distinct digest."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        vocabulary, codes, starts, bounds = _build_shingles(
            texts, similarity.shingle_words
        )
        word_hashes = sliding_window_view(
            np.append(hash_values(vocabulary), np.uint64(0))[codes],
            similarity.shingle_words,
        )
        factors = splitmix64(np.arange(similarity.shingle_words)) | np.uint64(1)
        shingle_hashes = splitmix64(
            sum(column * factor for column, factor in zip(word_hashes.T, factors))[
                starts
            ]
        )
        digests = [
            hashlib.sha256(shingle_hashes[start:end]).digest()[:16]
            for start, end in pairwise(bounds)
        ]
        labels = similarity.forest.labels(shingle_hashes, bounds)
        label_lists = to_list_array(
            labels.ravel(), np.arange(len(texts) + 1) * labels.shape[1]
        )
        return pa.StructArray.from_arrays(
            [pa.array(digests), label_lists], ["digest", "labels"]
        )

    signature = apply_in_slices(
        compute_signatures, F.col("text"), "struct<digest: binary, labels: array<long>>"
    ).alias("signature")
    with_signatures = docs.select(
        "key", F.octet_length("text").alias("bytes"), signature
    )
    rows = store(
        with_signatures.select(
            "key", "bytes", "signature.*", F.monotonically_increasing_id().alias("row")
        )
    )
    texts = rows.groupBy("digest").agg(
        F.count("*").alias("size"),
        F.min(F.struct("key", "row")).alias("first"),
        F.max("bytes").alias("bytes"),
        F.first("labels").alias("labels"),
    )
    return rows.select("key", "row", "digest"), store(
        texts.withColumn("member", F.monotonically_increasing_id())
    )


def _select_text_metadata(texts: DataFrame) -> DataFrame:
    return texts.select(
        "first.key", "member", "digest", "bytes", F.col("size").alias("copies")
    )


def _find_candidate_groups(
    texts: DataFrame, similarity: Similarity, store: Materializer
) -> DataFrame:
    """Return (``node``, ``member``) rows with the node's smallest member as ``hub`` and member count as ``size``."""
    node_members = store(find_candidate_nodes(similarity.forest, texts, store))
    node_stats = store(
        node_members.groupBy("node").agg(
            F.min("member").alias("hub"), F.count("*").alias("size")
        )
    )
    return store(
        join_groups(
            node_members, node_stats, ["node"], "inner", spread_by=F.col("member")
        )
    )


def _find_links(
    docs: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    core_threshold: float,
    store: Materializer,
) -> DataFrame:
    """Return rows with a ``member``, a ``root`` in the same cluster and a partial link count (``partners``).

    Texts with a similarity of at least ``core_threshold`` to the same pivot are linked without pairwise comparison.
    """

    def select_core_members(
        tile: pa.Table, _: np.ndarray, right: np.ndarray, jaccard: np.ndarray
    ) -> pa.Table:
        return tile.select(["member", "root", "copies"]).take(
            right[jaccard >= core_threshold]
        )

    def find_remaining_links(cores: DataFrame | None) -> DataFrame:
        routes = store(
            build_candidate_routes(
                metadata, candidate_groups, similarity.block_limit, store, cores
            )
        )
        return store(
            _verify(docs, routes, similarity, _summarise_links, _LINK_SUMMARY_SCHEMA)
        )

    metadata = _select_text_metadata(texts)
    candidate_groups = _find_candidate_groups(texts, similarity, store)
    oversized_groups = candidate_groups.filter(F.col("size") > similarity.block_texts)
    if oversized_groups.isEmpty():
        return find_remaining_links(None)

    routes = store(
        build_pivot_routes(metadata, oversized_groups, similarity.block_limit, store)
    )
    core_members = store(
        _verify(
            docs,
            routes,
            similarity,
            select_core_members,
            "member long, root long, copies long",
        )
    )
    core_sizes = store(core_members.groupBy("root").agg(F.sum("copies").alias("size")))
    core_links = join_groups(
        core_members, core_sizes, ["root"], "inner", spread_by=F.col("member")
    )
    remaining_links = find_remaining_links(
        core_members.selectExpr("member", "root AS core")
    )
    return remaining_links.unionByName(
        core_links.selectExpr("member", "root", "size - copies AS partners")
    )


def _verify(
    docs: DataFrame,
    routes: DataFrame,
    similarity: Similarity,
    report: Callable,
    schema: str,
) -> DataFrame:
    """Compute exact Jaccard similarities for the candidates in the materialized ``routes``.

    ``report`` receives each tile with the row indices and similarities of the pairs that meet the threshold.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        in_lower = tile["part"].to_numpy() == tile["lower"].to_numpy()
        in_upper = tile["part"].to_numpy() == tile["upper"].to_numpy()
        jaccard = _jaccard_matrix(
            tile["text"].combine_chunks(), in_lower, in_upper, similarity.shingle_words
        )
        is_linked = jaccard >= similarity.forest.threshold
        left, right = np.nonzero(
            np.triu(is_linked, 1) if (in_lower == in_upper).all() else is_linked
        )
        return report(
            tile,
            np.flatnonzero(in_lower)[left],
            np.flatnonzero(in_upper)[right],
            jaccard[left, right],
        )

    candidate_docs = (
        bloom_filter_rows(docs, routes, "key")
        .dropDuplicates(["key"])
        .join(routes, "key")
    )
    tiles = candidate_docs.withColumn("visited", F.explode("visited")).withColumns(
        {"lower": F.least("part", "visited"), "upper": F.greatest("part", "visited")}
    )
    return tiles.groupBy("root", "lower", "upper").applyInArrow(compare_tile, schema)


def _build_shingles(
    texts: pa.Array, size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, word codes (short texts padded with -1), shingle start offsets and per-text bounds."""
    words = split_words(texts, with_punctuation=True)
    lengths = np.maximum(np.diff(words.bounds), size)
    codes = np.full(lengths.sum(), -1, np.int32)
    codes[
        lengths_to_offsets(lengths)[segment_ids(words.bounds)]
        + segment_positions(words.bounds)
    ] = words.codes
    bounds = lengths_to_offsets(lengths - size + 1)
    return (
        words.vocabulary,
        codes,
        np.arange(bounds[-1]) + segment_ids(bounds) * (size - 1),
        bounds,
    )


def _jaccard_matrix(
    texts: pa.Array, rows: np.ndarray, columns: np.ndarray, size: int
) -> np.ndarray:
    """Compute exact Jaccard similarities between two subsets of ``texts``, comparing shingles word by word."""
    _, codes, starts, bounds = _build_shingles(texts, size)
    shingle_bytes = unflatten_bytes(
        sliding_window_view(codes, size)[starts].ravel(),
        np.arange(len(starts) + 1) * size,
    )
    shingles, bounds = distinct_per_segment(
        shingle_bytes.dictionary_encode().indices.to_numpy(), bounds
    )

    is_shared = np.bincount(shingles) > 1
    text_index = segment_ids(bounds)[is_shared[shingles]]
    column_index = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    intersections = np.zeros((rows.sum(), columns.sum()))
    for batch_start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        in_batch = (column_index >= batch_start) & (
            column_index < batch_start + _COLUMN_BATCH_SIZE
        )
        incidence = np.zeros(
            (len(texts), min(_COLUMN_BATCH_SIZE, is_shared.sum() - batch_start)),
            np.float32,
        )
        incidence[text_index[in_batch], column_index[in_batch] - batch_start] = 1
        intersections += incidence[rows] @ incidence[columns].T
    set_sizes = np.diff(bounds)
    return intersections / (set_sizes[rows, None] + set_sizes[columns] - intersections)


def _summarise_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Aggregate links into one row per linked text, with its connected component and link count within the tile."""
    members = tile["member"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    order = np.argsort(members)
    roots = np.argsort(order)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[order[roots]]
    link_counts = np.bincount(src, copy_counts[dst], len(members)).astype(np.int64)
    return pa.table(
        {"member": members, "root": members[order[roots]], "partners": link_counts}
    ).filter(link_counts > 0)
