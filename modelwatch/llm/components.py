"""Distributed connected components. The graph does not need to fit on a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.llm.groups import join_groups
from modelwatch.runtime import Materializer


def connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Return ``member`` and ``root`` for every non-root node, given an edge list with two integer columns.

    A root is the smallest node in its component. Each iteration halves path lengths by pointer jumping: a
    node's edge to its parent (smallest neighbor) is redirected to its grandparent, and its other edges are
    rewired to connect their endpoints' parents. Every iteration is materialized to truncate lineage and
    tolerate executor loss.
    """
    edges = store(_orient_edges(edges, *map(F.col, edges.columns), moved=F.lit(True)))
    while not edges.filter("moved").isEmpty():
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("end"), "low")
        nodes = store(endpoints.groupBy("end").agg(F.min("low"), F.count("*")))
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            parents = nodes.toDF(endpoint, f"{endpoint}_parent", "size")
            edges = join_groups(
                edges, parents, [endpoint], "inner", spread_by=F.col(other_endpoint)
            ).drop("size")
        is_parent_edge = F.col("low") == F.col("high_parent")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
        moved = ~is_parent_edge | (F.col("low") != F.col("low_parent"))
        edges = store(_orient_edges(edges, src, F.col("low_parent"), moved=moved))
    return edges.select(F.col("high").alias("member"), F.col("low").alias("root"))


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, *, moved: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return edges.filter(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))
