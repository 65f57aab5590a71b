"""Skew-aware joins between a large table and a lookup table with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwatch.config import SEED
from modelwatch.runtime import (
    checkpoint,
    is_broadcastable,
    materialize,
    get_shuffle_partitions,
)

_KEY_SAMPLE_FRACTION = 0.01


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be unique on ``join_key``.

    Supports ``left``, ``inner``, ``left_semi`` and ``left_anti`` joins. The lookup is broadcast only if its
    measured size allows it. Otherwise skewed keys are salted across several tasks, and their lookup rows
    are replicated for each salt value.
    """
    if not is_broadcastable(lookup_df):
        lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)

    skewed_keys_df = F.broadcast(_estimate_tasks_per_skewed_key(df, join_key))
    num_salts = F.coalesce("_tasks", F.lit(1))
    partition_id = F.spark_partition_id()
    # Salt by partition ID, which is stable across retries. Null keys never match, so they can take any salt.
    salt = F.when(F.isnull(join_key), partition_id).otherwise(partition_id % num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = (
        df.join(skewed_keys_df, join_key, "left")
        .withColumn("_salt", salt)
        .drop("_tasks")
    )
    replicated_df = (
        lookup_df.join(skewed_keys_df, join_key, "left")
        .withColumn("_salt", all_salts)
        .drop("_tasks")
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def _estimate_tasks_per_skewed_key(df: DataFrame, join_key: str) -> DataFrame:
    """Estimate the task count for each key that exceeds one task's share of the rows.

    There are fewer such keys than shuffle partitions. The estimate is based on a sample and affects only
    partitioning, never the join result.
    """
    counts_df = (
        df.select(join_key)
        .sample(_KEY_SAMPLE_FRACTION, SEED)
        .groupBy(join_key)
        .agg(F.count("*").alias("_rows"))
    )
    row_fraction = F.col("_rows") / counts_df.agg(F.sum("_rows")).scalar()
    num_tasks = F.ceil(row_fraction * get_shuffle_partitions(df)).cast("int")
    return checkpoint(
        counts_df.select(join_key, num_tasks.alias("_tasks")).filter("_tasks > 1")
    )
