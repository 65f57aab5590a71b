"""Tests for sharding, using recursive bucket splitting as the reference."""

from pathlib import Path

from pyspark.sql import functions as F

from modelwatch.llm import jobs
from modelwatch.llm.sharding import assign_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    read_document_texts,
    table,
    with_conflicting_columns,
)
from tests.support import collect_as_dict

DOC_SIZE_SCHEMA = "doc_id long, bytes long"


def split(rows, max_bytes, prefix=""):
    """Return the shard name for each document ID, given (doc_id, hash bits, size in bytes) rows."""
    if len(rows) <= 1 or sum(size for _, _, size in rows) <= max_bytes:
        return {doc_id: f"h{prefix}" for doc_id, _, _ in rows}
    left_shards, right_shards = (
        split(
            [row for row in rows if row[1].startswith(prefix + bit)],
            max_bytes,
            prefix + bit,
        )
        for bit in "01"
    )
    return left_shards | right_shards


def test_splits_only_oversized_buckets(spark, either_path):
    docs_df = table(
        spark,
        [(n, 700 if n % 9 == 0 else 1500 if n == 5 else n % 20) for n in range(900)],
        DOC_SIZE_SCHEMA,
    )
    hashed_rows = docs_df.select(
        "doc_id", F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0"), "bytes"
    ).collect()
    assert collect_as_dict(
        assign_shards(docs_df, "doc_id", F.col("bytes"), 1000), "doc_id", "shard"
    ) == split(hashed_rows, 1000)


def test_adding_rows_only_splits_existing_shards(spark):
    before, after = (
        collect_as_dict(
            assign_shards(spark.range(n), "id", F.lit(1), 32), "id", "shard"
        )
        for n in (500, 520)
    )
    assert all(after[key].startswith(shard) for key, shard in before.items())
    assert sum(after[key] == shard for key, shard in before.items()) > 300


def test_skewed_keys_split_into_overflow_shards_within_size_limit(spark, distributed):
    rows = (
        [(None, n % 30) for n in range(200)]
        + [(1, 10)] * 150
        + [(1, 51), (1, 51), (1, 500), (2, None), (3, 900)]
    )
    docs_df = with_conflicting_columns(table(spark, rows, DOC_SIZE_SCHEMA)).withColumn(
        "shard", F.lit("stale")
    )
    sharded_df = assign_shards(docs_df, "doc_id", F.col("bytes"), 100)
    shard_stats = (
        sharded_df.groupBy("shard")
        .agg(F.count("*"), F.sum(F.coalesce("bytes", F.lit(0))))
        .collect()
    )
    assert collect_multiset(sharded_df, "doc_id", "bytes") == collect_multiset(
        docs_df, "doc_id", "bytes"
    )
    assert sorted((count, size) for _, count, size in shard_stats if size > 100) == [
        (1, 500),
        (1, 900),
    ]
    assert len(shard_stats) < 100
    assert_conflicting_columns_preserved(sharded_df)


def test_job_writes_all_documents_with_one_file_per_shard(spark, small_data, tmp_path):
    manifest_df = jobs.shard_documents(
        spark, small_data, str(tmp_path), max_bytes=60_000
    )
    shard_sizes = collect_as_dict(
        manifest_df.groupBy("shard").agg(F.sum("n_bytes").alias("bytes")),
        "shard",
        "bytes",
    )
    assert (
        len(shard_sizes) == len(list(Path(tmp_path).glob("shards/*/*.parquet"))) > 4
        and max(shard_sizes.values()) <= 60_000
    )
    assert sorted(
        spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text").collect()
    ) == sorted(read_document_texts(small_data))
    assert sorted(
        row.bytes for row in spark.read.parquet(f"{tmp_path}/buckets").collect()
    ) == sorted(shard_sizes.values())


def test_empty_input_returns_no_rows(spark, data):
    table(spark, []).write.parquet(f"{data}/documents.parquet")
    assert jobs.shard_documents(spark, data).count() == 0
