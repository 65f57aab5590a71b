"""Tests for the shared join, Bloom filter and connected components helpers."""

import random

from pyspark.sql import functions as F

from modelwatch.llm.components import connected_components
from modelwatch.llm.groups import join_groups, bloom_filter_rows
from modelwatch.runtime import materialize
from tests.llm.corpus import table
from tests.support import column, collect_as_dict


def test_join_spreads_skewed_key_across_partitions(spark, distributed):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id div 6) AS group")
    groups_df = materialize(df.groupBy("group").agg(F.count("*").alias("size")))
    joined_df = join_groups(df, groups_df, ["group"], "inner", spread_by=F.col("id"))
    partition_counts = column(
        joined_df.groupBy("size", F.spark_partition_id()).count().filter("size = 3000"),
        "count",
    )
    assert joined_df.count() == 9000
    assert sum(partition_counts) == 3000 and max(partition_counts) < 1500


def test_bloom_filter_has_no_false_negatives_and_negation_returns_complement(spark):
    df = spark.range(20000)
    keys_df = spark.range(0, 20000, 100)
    matched_ids = set(column(bloom_filter_rows(df, keys_df, "id"), "id"))
    assert set(range(0, 20000, 100)) <= matched_ids and len(matched_ids) < 220
    assert (
        set(column(bloom_filter_rows(df, keys_df, "id", passing=False), "id"))
        == set(range(20000)) - matched_ids
    )


def test_connected_components_of_paths_stars_and_cycles(spark):
    shuffled_nodes = random.Random(1).sample(range(100, 140), 40)
    edges = [(node, node + 1) for node in range(63)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(999, leaf) for leaf in range(500, 700)] + [
        (200, 201),
        (201, 202),
        (202, 200),
        (202, 200),
        (300, 300),
    ]
    roots = collect_as_dict(
        connected_components(table(spark, edges, "a long, b long"), materialize),
        "member",
        "root",
    )
    expected = (
        dict.fromkeys(range(1, 64), 0)
        | dict.fromkeys(range(101, 140), 100)
        | {201: 200, 202: 200}
    )
    assert roots == expected | dict.fromkeys([*range(501, 700), 999], 500)
