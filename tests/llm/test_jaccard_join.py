"""Tests for the Jaccard similarity join, using brute-force pairwise comparison as the reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from modelwatch.llm import jaccard_join, jobs
from modelwatch.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from modelwatch.llm.lsh_forest import LSHForest, find_candidate_nodes
from modelwatch.llm.texts import lengths_to_offsets, splitmix64
from modelwatch.runtime import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    nulls_last,
    generate_words,
    read_document_texts,
    table,
    with_conflicting_columns,
)

BASE = generate_words(104, 1)
LONG = generate_words(60_000, 2)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "Two\tWORDS"),
        (6, "two words more"),
        (7, "words two"),
    ],
    *[
        (8, "said twice"),
        (8, "said twice"),
        (8, "the same id"),
        (None, "said twice"),
        (None, "no id at all"),
    ],
    # Sharing 80 of 100 shingles is exactly at the threshold; 63 of 80 is just below it.
    *[(10, " ".join(BASE)), (11, " ".join(BASE[:84])), (12, " ".join(BASE[:67]))],
    *[
        (21, " ".join(LONG)),
        (20, " ".join(LONG[5000:])),
        (22, " ".join(LONG[:20_000] + generate_words(20_000, 3))),
    ],
]


def find_similarity_edges(rows):
    def build_shingles(text):
        words = (text or "").lower().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    shingle_sets = [build_shingles(text) for _, text in rows]
    edges = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(left & right)
        if 5 * intersection_size >= 4 * (
            union_size := len(left) + len(right) - intersection_size
        ):
            edges[i, j] = intersection_size / union_size
    return edges


def expected_clusters(rows):
    edges = find_similarity_edges(rows)
    clusters = [{node} for node in range(len(rows))]
    for src, dst in edges:
        merged = clusters[src] | clusters[dst]
        for node in merged:
            clusters[node] = merged
    degrees = Counter(node for edge in edges for node in edge)
    roots = [
        min(members, key=lambda node: (nulls_last(rows[node][0]), node))
        for members in clusters
    ]
    ids = [doc_id for doc_id, _ in rows]
    return Counter(
        (ids[n], ids[root], degrees[n], len(clusters[n]), n == root)
        for n, root in enumerate(roots)
    )


def generate_near_duplicates(count, first_id, seed):
    rng = random.Random(seed)
    base_words = generate_words(120, seed)
    variants = (
        [word if rng.random() > 0.012 else f"x{rng.random()}" for word in base_words]
        for _ in range(count)
    )
    return [(first_id + n, " ".join(words)) for n, words in enumerate(variants)]


def generate_templated_docs(count, first_id, seed, num_suffix_words):
    template_words = generate_words(104, seed)
    return [
        (
            first_id + n,
            " ".join(template_words + generate_words(num_suffix_words, f"{seed} {n}")),
        )
        for n in range(count)
    ]


@pytest.fixture
def shipped(monkeypatch):
    """Record how many texts each `_verify` call routes to its comparison tiles."""
    routed_counts = []
    original_verify = jaccard_join._verify

    def count_and_verify(docs_df, routes_df, *args):
        routed_counts.append(routes_df.selectExpr("explode(visited)").count())
        return original_verify(docs_df, routes_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    return routed_counts


def collect_candidate_pairs(spark, forest, shingle_sets):
    labels = forest.labels(
        splitmix64(np.concatenate(shingle_sets)),
        lengths_to_offsets(list(map(len, shingle_sets))),
    )
    labels_df = materialize(
        table(
            spark, list(enumerate(labels.tolist())), "member long, labels array<long>"
        )
    )
    nodes_df = (
        find_candidate_nodes(forest, labels_df, materialize)
        .groupBy("node")
        .agg({"member": "collect_set"})
    )
    return {
        pair
        for _, members in nodes_df.collect()
        for pair in combinations(sorted(members), 2)
    }


def test_edge_case_rows_match_brute_force(spark):
    assert collect_multiset(
        cluster_near_duplicates(with_conflicting_columns(table(spark, EDGE_CASE_ROWS)))
    ) == expected_clusters(EDGE_CASE_ROWS)


def test_large_clusters_chains_and_duplicates_match_brute_force_with_small_blocks(
    spark, distributed
):
    chain_words = generate_words(400, 5)
    rows = generate_near_duplicates(60, 100, 4) + [
        (300 - n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(12)
    ]
    rows += [(1000 + n, rows[7][1]) for n in range(90)]
    settings = Similarity(forest=LSHForest(crowd=8), block_texts=7)
    assert collect_multiset(
        cluster_near_duplicates(table(spark, rows), similarity=settings)
    ) == expected_clusters(rows)


def test_dense_clusters_are_counted_without_pairwise_comparison(spark, shipped):
    rows = generate_templated_docs(150, 0, "one", 2) + generate_templated_docs(
        100, 1000, "other", 3
    )
    clusters_df = cluster_near_duplicates(
        table(spark, rows + rows[:9]), similarity=Similarity(block_texts=10)
    )
    assert collect_multiset(clusters_df) == expected_clusters(rows + rows[:9])
    assert sum(shipped) < 1.2 * len(rows)


def test_texts_similar_only_to_pivot_form_one_star_cluster(spark, shipped):
    # Each variant takes 100 of its 115 shingles from the template, so any two variants share only 100 of 130.
    rows = generate_templated_docs(120, 0, "page", 15) + generate_templated_docs(
        1, 500, "page", 0
    )
    settings = Similarity(block_texts=10)
    assert collect_multiset(
        drop_near_duplicates(table(spark, rows), similarity=settings)
    ) == Counter(rows[:1])
    assert sum(shipped) < 1.2 * len(rows)
    assert collect_multiset(
        cluster_near_duplicates(table(spark, rows), similarity=settings)
    ) == expected_clusters(rows)


def test_find_similar_pairs_returns_representatives_with_exact_similarity(spark):
    rows = generate_near_duplicates(25, 0, 6)
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    pairs_df, membership_df = find_similar_pairs(table(spark, rows))
    assert collect_multiset(membership_df) == Counter(
        (doc_id, first_id_by_text[text]) for doc_id, text in rows
    )
    assert collect_multiset(pairs_df) == {
        (*edge, similarity): 1
        for edge, similarity in find_similarity_edges(rows).items()
        if set(edge) <= {*first_id_by_text.values()}
    }


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    )
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS[index] for index in (0, 3, 5, 6, 7, 9, 11, 12, 14, 16, 17)
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(table(spark, [])).count() == 0


def test_adaptive_depth_reduces_boilerplate_false_positives_and_keeps_recall_at_threshold(
    spark,
):
    boilerplate = np.arange(35)
    true_pairs = {(2 * pair, 2 * pair + 1) for pair in range(2000)}
    shingle_sets = [
        np.append(boilerplate, 1000 * (1 + n // 2) + np.arange(55) + 10 * (n % 2))
        for n in range(4000)
    ]
    adaptive_pairs, fixed_pairs = (
        collect_candidate_pairs(spark, LSHForest(crowd=node_size_limit), shingle_sets)
        for node_size_limit in (4, 10**6)
    )
    assert len(adaptive_pairs & true_pairs) >= 0.998 * len(true_pairs)
    assert len(adaptive_pairs - true_pairs) < len(fixed_pairs - true_pairs) / 3


def test_depths_depend_on_recall_and_threshold_and_unreachable_recall_raises():
    assert (
        LSHForest(target_recall=0.9).depths[0]
        > LSHForest().depths[0]
        > LSHForest(threshold=0.5).depths[0]
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1, trees=4)


def test_job_matches_brute_force(spark, medium_data):
    assert collect_multiset(
        jobs.find_near_copies(spark, medium_data)
    ) == expected_clusters(read_document_texts(medium_data))
