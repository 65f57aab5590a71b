"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one bucket. Each level splits every bucket by its documents' next bytes, until a bucket
holds a single document or all its texts are fully consumed. Equality is therefore based on the actual bytes,
never on a hash. A document is resolved as soon as it is known to be unique, and only its unread suffix is
passed between levels. The digit width grows with each level, so long duplicates need few levels.

Bucket sizes are partially aggregated before the shuffle and large buckets are salted, so no task receives a
whole group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.functions.columns import as_column, quoted
from modelwatch.llm.groups import join_groups, keep_representatives, row_key, union_all
from modelwatch.runtime import Materializer, materialize, scratch_tables

DIGIT_BYTES = (2**8, 2**12, 2**16, 2**20, 2**24)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space, treating null as an empty string."""
    text = F.coalesce(as_column(text).cast("string"), F.lit(""))
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    carry: Sequence[Column | str] = (),
    digit_bytes: Sequence[int] = DIGIT_BYTES,
) -> DataFrame:
    """Return one row per document with its id, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Texts are duplicates if they match in full after ``collapse_whitespace``; null is treated as empty. Each
    group keeps exactly one row, the one with the smallest id (nulls last). Identical rows are treated like any
    other duplicates. Other columns are ignored, and empty input produces an empty result.

    ``digit_bytes`` sets the digit width per level, reusing the last for deeper levels. It does not affect the result.
    """
    decisions = _resolve_duplicates(docs, id_column, text_column, carry, digit_bytes)
    id_columns = F.col("key.id").alias(id_column), F.col("winner.id").alias("keep_id")
    return decisions.select(
        *id_columns, "group_size", "kept", *(["carried.*"] if carry else [])
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all columns unchanged."""
    decisions = _resolve_duplicates(docs, id_column, text_column, (), DIGIT_BYTES)
    return keep_representatives(docs, row_key(id_column, text_column), decisions)


def _resolve_duplicates(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    carry: Sequence[Column | str],
    digit_bytes: Sequence[int],
) -> DataFrame:
    if min(digit_bytes) < 1:
        raise ValueError("a digit must have at least one byte")
    pending = docs.select(
        row_key(id_column, text_column).alias("key"),
        (F.struct(*carry) if carry else F.lit(0)).alias("carried"),
        collapse_whitespace(quoted(text_column)).cast("binary").alias("unread"),
        F.lit(0).cast("long").alias("bucket"),
        F.spark_partition_id().cast("long").alias("row"),
    )
    resolved_dfs = []
    with scratch_tables(docs.sparkSession) as store:
        for level in count():
            width = digit_bytes[min(level, len(digit_bytes) - 1)]
            # Rows get unique ids when first materialized. Until then, identical rows are indistinguishable.
            refined = store(_refine_buckets(pending, width, store, may_end=level > 0))
            resolved_dfs.append(
                refined.filter("settled").select(
                    "key", "carried", "winner", "group_size", "kept"
                )
            )
            pending = refined.filter("NOT settled").select(pending.columns)
            if pending.isEmpty():
                return materialize(union_all(resolved_dfs))


def _refine_buckets(
    df: DataFrame, width: int, store: Materializer, *, may_end: bool
) -> DataFrame:
    """Split buckets by the next ``width`` bytes. Resolve unique rows and, if ``may_end``, fully consumed buckets."""
    df = df.withColumns(
        {
            "digit": F.substring("unread", 1, width),
            "unread": F.substr("unread", F.lit(width + 1)),
        }
    )
    child_buckets = df.groupBy("bucket", "digit").agg(
        F.count("*").alias("size"),
        F.min(F.struct("key", "row")).alias("first"),
        ((F.max(F.length("unread")) == 0) & F.lit(may_end)).alias("ended"),
    )
    multi_row_buckets = store(
        child_buckets.filter("size > 1").withColumn(
            "child", F.monotonically_increasing_id()
        )
    )
    is_unique = F.isnull("child")
    return join_groups(
        df,
        multi_row_buckets,
        ["bucket", "digit"],
        "left",
        spread_by=F.struct("key", "row"),
    ).select(
        "key",
        "carried",
        F.when(~is_unique, F.col("unread")).alias("unread"),
        F.col("child").alias("bucket"),
        F.monotonically_increasing_id().alias("row"),
        (is_unique | F.col("ended")).alias("settled"),
        F.coalesce("first.key", "key").alias("winner"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("first.row") == F.col("row"))).alias("kept"),
    )
