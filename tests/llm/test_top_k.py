"""Tests for top-k inner product search against a brute-force baseline."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from modelwatch.llm import jobs, top_k
from modelwatch.llm.top_k import BlockSizes, top_inner_products
from tests.llm.corpus import collect_multiset, table, with_conflicting_columns
from tests.llm.statements import assert_matches_sql
from tests.support import assert_same_rows

INTEGER_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"
SMALL_BLOCKS = BlockSizes(queries=16, vectors=100, bucket=40, seeds=8)


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in vectors
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def generate_clustered_vectors(count, norm_sigma, seed):
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(30, 4))[rng.integers(30, size=count)] + rng.normal(
        0, 0.01, (count, 4)
    )
    return (
        directions
        / np.linalg.norm(directions, axis=1)[:, None]
        * rng.lognormal(7, norm_sigma, (count, 1))
    )


@pytest.mark.parametrize(
    "values",
    [
        generate_clustered_vectors(600, 1, 0),
        generate_clustered_vectors(600, 0.001, 1),
        np.random.default_rng(2).integers(-1, 2, (600, 3)),
    ],
    ids=["varied lengths", "equal lengths", "ties and zeros"],
)
def test_integer_search_matches_brute_force(spark, values):
    rows = list(enumerate(values.astype(int).tolist()))
    result_df = top_inner_products(
        table(spark, rows[::15], INTEGER_EMBEDDING_SCHEMA),
        table(spark, rows, INTEGER_EMBEDDING_SCHEMA),
        5,
        sizes=SMALL_BLOCKS,
    )
    assert collect_multiset(result_df) == Counter(
        brute_force_top_k(rows[::15], rows, 5)
    )


def test_double_search_matches_brute_force(spark):
    rows = list(enumerate(generate_clustered_vectors(300, 0.3, 3).tolist()))
    schema = "vec_id long, embedding array<double>"
    result_df = top_inner_products(
        table(spark, rows[:20], schema),
        table(spark, rows, schema),
        3,
        sizes=SMALL_BLOCKS,
    )
    assert_same_rows(result_df.collect(), list(brute_force_top_k(rows[:20], rows, 3)))


@pytest.mark.parametrize("spread", [1, 0.0001], ids=["by length", "by coordinates"])
def test_pruning_skips_most_inner_products(monkeypatch, spread):
    def products_spy(*args):
        computed_scores.append(original_products(*args))
        return computed_scores[-1]

    vectors = generate_clustered_vectors(8000, spread, 4)
    computed_scores = []
    original_products = top_k._products
    monkeypatch.setattr(top_k, "_products", products_spy)
    vector_table = pa.table(
        {
            "id": range(8000),
            "vector": list(vectors),
            "norm": np.linalg.norm(vectors, axis=1),
        }
    )
    top_matches = top_k._search_top_k(
        vector_table[:50].append_column("floor", [[-math.inf] * 50]),
        vector_table,
        3,
        400,
        False,
    )
    assert (
        top_matches.id.reshape(50, 3).tolist()
        == np.argsort(-vectors[:50] @ vectors.T)[:, :3].tolist()
    )
    assert sum(scores.size for scores in computed_scores) < 0.15 * 50 * 8000


def test_handles_nulls_duplicates_and_mismatched_dimensions(spark):
    valid_rows = [
        (1, [3, 0]),
        (2, [-1, -1]),
        (2, [-1, -1]),
        (3, [-2]),
        (4, [0, 0, 9]),
        (5, []),
        (6, [2**30, 2**30 + 1]),
    ]
    vectors_df = with_conflicting_columns(
        table(
            spark,
            [*valid_rows, (None, [9, 9]), (7, None), (8, [9, None])],
            INTEGER_EMBEDDING_SCHEMA,
        )
    )
    assert collect_multiset(top_inner_products(vectors_df, vectors_df, 10)) == Counter(
        brute_force_top_k(valid_rows, valid_rows, 10)
    )
    assert collect_multiset(top_inner_products(vectors_df, vectors_df, 4)) == Counter(
        brute_force_top_k(valid_rows, valid_rows, 4)
    )


def test_large_scores_are_exact_and_saturate_on_overflow(spark):
    vectors_df = table(
        spark, [(1, [2**31 + 1]), (2, [2**40])], INTEGER_EMBEDDING_SCHEMA
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id = 1"), vectors_df, 2, skip_same_id=False
    )
    assert collect_multiset(result_df) == Counter(
        [(1, 1, 2, 2**63 - 1), (1, 2, 1, (2**31 + 1) ** 2)]
    )


def test_empty_queries_or_vectors_return_no_rows(spark):
    empty_df = table(spark, [], INTEGER_EMBEDDING_SCHEMA)
    single_row_df = table(spark, [(1, [1])], INTEGER_EMBEDDING_SCHEMA)
    assert (
        top_inner_products(empty_df, single_row_df, 5).count()
        == top_inner_products(single_row_df, empty_df, 5).count()
        == 0
    )


def test_job_excludes_non_finite_vectors(spark, data):
    rows = [(0, [1.0, -0.001]), (1, [0.5, 1.0])]
    rows += [(2, [math.nan, 1.0]), (50, [-math.inf, 1.0]), (3, [None, 1.0]), (4, None)]
    table(spark, rows, "vec_id long, embedding array<float>").write.parquet(
        f"{data}/embeddings.parquet"
    )
    assert collect_multiset(jobs.search_embeddings(spark, data)) == {
        (0, 1, 1, 256 * 128 - 256): 1
    }


def test_job_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        jobs.search_embeddings(spark, medium_data),
        jobs.TOP_INNER_PRODUCTS_SQL,
        medium_data,
    )
