"""Partition a table into size-bounded shards with extendible hashing, using only DataFrame operations.

A bucket is a bit prefix of the key's hash. Starting from the empty prefix, a bucket is split on the next bit
only if it exceeds the byte limit. As the table grows, unsplit shards keep their rows and names, and readers
can look up a key's shard in the directory without scanning the data.

Sizes are aggregated for multiple prefix depths per pass, so the full table is only shuffled on write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.functions.columns import as_column
from modelwatch.llm.groups import union_all
from modelwatch.operators.joins import join_lookup
from modelwatch.operators.ordering import add_running_aggregates
from modelwatch.runtime import materialize, scratch_tables

_HASH_BITS = 62
_BITS_PER_PASS = 8


def split_buckets(
    df: DataFrame, key: Column | str, size: Column, max_bytes: int
) -> DataFrame:
    """Return the non-empty buckets as ``bucket``, local ``depth``, ``rows``, ``bytes`` and an ``overflows`` flag.

    A bucket ID is a leading 1 bit followed by the prefix bits. A bucket overflows if it exceeds ``max_bytes``
    and has multiple rows that all share one hash, so it cannot be split further.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    with scratch_tables(df.sparkSession) as store:
        pending_df = store(_select_hash_and_size(df, key, size))
        expected_depth = (
            (pending_df.agg(F.sum("bytes")).first()[0] or 0) // max_bytes
        ).bit_length()
        min_depth, max_depth, bucket_dfs = 0, min(expected_depth + 2, _HASH_BITS), []
        while True:
            nodes_df = store(_prefix_sizes(pending_df, min_depth, max_depth, max_bytes))
            split_df = nodes_df.filter("splits").select(
                F.col("bucket").alias("parent"), F.col("depth").alias("above")
            )
            unsplit_df = nodes_df.filter("NOT splits").drop("splits")
            bucket_dfs.append(unsplit_df.filter(F.col("depth") == min_depth))
            bucket_dfs.append(
                unsplit_df.join(
                    split_df, F.shiftright("bucket", 1) == F.col("parent"), "left_semi"
                )
            )

            frontier_df = split_df.filter(F.col("above") == max_depth).select("parent")
            if frontier_df.isEmpty():
                return materialize(union_all(bucket_dfs))
            pending_df = store(
                join_lookup(
                    pending_df.withColumn("parent", _hash_prefix(max_depth)),
                    frontier_df,
                    "parent",
                    "left_semi",
                )
            )
            min_depth, max_depth = max_depth + 1, min(
                max_depth + _BITS_PER_PASS, _HASH_BITS
            )


def assign_shards(
    df: DataFrame,
    key: Column | str,
    size: Column,
    max_bytes: int,
    buckets_df: DataFrame | None = None,
) -> DataFrame:
    """Add a ``shard`` column with each row's shard name, replacing any existing column of that name.

    Shard names are ``h`` followed by the hash prefix, e.g. ``h0110``. A shard's total size never exceeds
    ``max_bytes``, except that a single oversized row gets its own shard. Null sizes count as 0, and null is a
    valid key. Rows with the same key are colocated if they fit; otherwise they go to overflow pages
    (``h0110-0``, ``h0110-1``, ...), which are numbered in parallel. Empty input yields an empty result. To avoid
    recomputation, pass the output of ``split_buckets`` for the same arguments as ``buckets_df``.
    """
    buckets_df = (
        split_buckets(df, key, size, max_bytes) if buckets_df is None else buckets_df
    )
    num_buckets, max_depth, has_overflow = buckets_df.agg(
        F.count("*"), F.max("depth"), F.max("overflows")
    ).first()
    # A few very large rows can make individual buckets deep. Those share a slot to avoid doubling the directory.
    global_depth = min(max_depth or 0, num_buckets.bit_length() + 1)
    hashed_df = _select_hash_and_size(
        df, key, size, F.struct("*").alias("row")
    ).withColumn("slot", _hash_prefix(global_depth))
    matching_bucket = F.expr(
        f"filter(buckets, each -> each.bucket = shiftright(hash, {_HASH_BITS} - each.depth))[0]"
    )
    assigned_df = join_lookup(
        hashed_df, _build_bucket_directory(buckets_df, global_depth), "slot"
    ).select("row", "bytes", matching_bucket.alias("own"))
    assigned_df = assigned_df.select(
        "row",
        "bytes",
        "own.overflows",
        F.expr("'h' || substr(bin(own.bucket), 2)").alias("shard"),
    )
    if has_overflow:
        assigned_df = assigned_df.filter("NOT overflows").unionByName(
            _assign_pages(assigned_df.filter("overflows"), max_bytes)
        )
    return assigned_df.select(
        *(F.col("row")[name].alias(name) for name in df.drop("shard").columns), "shard"
    )


def write_shards(
    df: DataFrame, key: Column | str, size: Column, max_bytes: int, output_dir: str
) -> DataFrame:
    """Write one Parquet file per shard to ``shards`` and bucket metadata to ``buckets``; return the written rows.

    Neither subdirectory may already exist under ``output_dir``.
    """
    buckets_df = split_buckets(df, key, size, max_bytes)
    assigned_df = assign_shards(df, key, size, max_bytes, buckets_df)
    assigned_df.repartition("shard").write.partitionBy("shard").parquet(
        f"{output_dir}/shards"
    )
    buckets_df.write.parquet(f"{output_dir}/buckets")
    return df.sparkSession.read.schema(assigned_df.schema).parquet(
        f"{output_dir}/shards"
    )


def _select_hash_and_size(
    df: DataFrame, key: Column | str, size: Column, *extra_columns: Column
) -> DataFrame:
    key_hash = F.shiftrightunsigned(
        F.xxhash64(as_column(key)), 64 - _HASH_BITS
    ).bitwiseOR(F.lit(2**_HASH_BITS))
    return df.select(
        key_hash.alias("hash"),
        F.coalesce(size, F.lit(0)).cast("long").alias("bytes"),
        *extra_columns,
    )


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", _HASH_BITS - depth)


def _prefix_sizes(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Aggregate sizes per non-empty prefix at ``max_depth``, then roll them up to each depth from ``min_depth``."""
    aggregates = [
        F.sum("rows").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.min("low").alias("low"),
    ]
    aggregates.append(F.max("high").alias("high"))
    row_stats_df = df.selectExpr(
        "hash", "1L AS rows", "bytes", "hash AS low", "hash AS high"
    )
    leaf_stats_df = (
        row_stats_df.groupBy(_hash_prefix(max_depth))
        .agg(*aggregates)
        .withColumn("depth", F.expr(f"explode(sequence({min_depth}, {max_depth}))"))
    )
    nodes_df = leaf_stats_df.groupBy(
        F.expr(f"shiftright(low, {_HASH_BITS} - depth)").alias("bucket"), "depth"
    ).agg(*aggregates)
    is_oversized = F.col("bytes") > max_bytes
    is_splittable = F.col("low") < F.col("high")
    flags = {
        "splits": is_oversized & is_splittable,
        "overflows": is_oversized & ~is_splittable & (F.col("rows") > 1),
    }
    return nodes_df.withColumns(flags).drop("low", "high")


def _build_bucket_directory(buckets_df: DataFrame, global_depth: int) -> DataFrame:
    """Map each occupied directory ``slot`` (a prefix of ``global_depth`` bits) to its ``buckets``."""
    free_bits = f"greatest({global_depth} - depth, 0)"
    first_slot = f"shiftleft(shiftright(bucket, greatest(depth - {global_depth}, 0)), {free_bits})"
    slots_df = buckets_df.withColumn(
        "slot",
        F.expr(
            f"explode(sequence({first_slot}, {first_slot} + shiftleft(1L, {free_bits}) - 1))"
        ),
    )
    return slots_df.groupBy("slot").agg(
        F.collect_list(F.struct("bucket", "depth", "overflows")).alias("buckets")
    )


def _assign_pages(df: DataFrame, max_bytes: int) -> DataFrame:
    """Append an overflow page number to each row's shard name.

    A page holds either one large row or the small rows that start in the same range of ``max_bytes / 2`` bytes.
    """
    numbered_df = materialize(df.withColumn("number", F.monotonically_increasing_id()))
    order_by = ["bytes", F.xxhash64(F.to_json("row")), "number"]
    page = F.expr(f"before div {-(-max_bytes // 2)} + int(2 * bytes > {max_bytes})")
    offsets_df = add_running_aggregates(
        numbered_df, ["shard"], order_by, sum_before={"before": "bytes"}
    )
    return offsets_df.withColumn("shard", F.concat_ws("-", "shard", page)).select(
        df.columns
    )
