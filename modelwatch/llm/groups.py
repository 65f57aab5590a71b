"""Skew-aware joins between rows and their group aggregates, where one group may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.functions.columns import quoted
from modelwatch.operators.ordering import top_rows
from modelwatch.runtime import is_broadcastable, materialize, get_shuffle_partitions

_ROWS_PER_SALT = 64
_BLOOM_FILTER_WORDS = 2**19


def row_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies and sorts documents by id (nulls last), with a text hash as the tiebreaker."""
    doc_id = F.col(quoted(id_column))
    text = F.col(quoted(text_column))
    text_hash = F.xxhash64(text, text.isNull())
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), text_hash.alias("variant")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Column,
) -> DataFrame:
    """Join ``df`` to ``groups``, a materialized table with one row per join key and its row count in ``size``.

    ``how`` is ``inner`` or ``left``. Uses a broadcast join if the measured size of ``groups`` allows it, and a
    salted join otherwise.
    """
    if is_broadcastable(groups):
        return df.join(F.broadcast(groups), list(keys), how)
    return join_salted(df, groups, keys, how, spread_by=spread_by)


def join_salted(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Column,
) -> DataFrame:
    """Join like ``join_groups``, salting hot keys with a hash of ``spread_by`` to reduce skew.

    The number of hot keys is capped at the shuffle partition count, as no other key can exceed one partition's share.
    """
    num_partitions = get_shuffle_partitions(df)
    key_hash = F.xxhash64(*keys)
    large_groups = groups.filter(F.col("size") > _ROWS_PER_SALT).select(
        key_hash.alias("_steer"), "size"
    )
    hot_keys = (
        large_groups.orderBy(F.desc("size"), "_steer")
        .limit(num_partitions)
        .groupBy("_steer")
    )
    salt_counts = F.broadcast(
        hot_keys.agg(
            F.least(
                F.ceil(F.max("size") / _ROWS_PER_SALT), F.lit(num_partitions)
            ).alias("_salts")
        )
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_steer", key_hash).join(
            salt_counts, "_steer", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_steer", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_groups = add_salt(
        groups, F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted_df.join(replicated_groups, [*keys, "_salt"], how).drop("_salt")


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, key: str, *, passing: bool = True
) -> DataFrame:
    """Return rows whose key may be in ``keys_df``, or the rest if ``passing`` is false, without shuffling ``df``.

    Uses a Bloom filter of at most 2**19 words to prune most of the input to an exact join. Tens of millions
    of keys saturate the filter, at which point every row passes and the join does all the filtering.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(_BLOOM_FILTER_WORDS))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64({key}) >> {shift} & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(
        F.broadcast(bloom_filter),
        might_contain,
        "left_semi" if passing else "left_anti",
    )


def keep_representatives(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return one representative row of ``docs`` per group, with all columns unchanged.

    ``decisions`` has one row per document: its ``key``, its representative's key (``winner``) and a ``kept`` flag.
    If several rows share the representative's key, a hash of the full row breaks the tie.
    """
    has_representative_key = (F.col("key") == F.col("winner")).alias("stays")
    duplicate_keys = materialize(
        decisions.filter("NOT kept").select("key", has_representative_key).distinct()
    )
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    deduplicated = top_rows(
        bloom_filter_rows(keyed_docs, duplicate_keys, "key"),
        ["key"],
        [F.xxhash64(F.to_json("row"))],
        1,
    )
    representatives = deduplicated.join(
        duplicate_keys.filter("NOT stays"), "key", "left_anti"
    )
    return (
        bloom_filter_rows(keyed_docs, duplicate_keys, "key", passing=False)
        .unionByName(representatives)
        .select("row.*")
    )
