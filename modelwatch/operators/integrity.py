"""Integrity checks on labelled data for issues that range and null rules miss. Each counts the affected rows."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwatch.operators.cleaning import encode_yes_no
from modelwatch.operators.statistics import unpivot_columns

NULL_PLACEHOLDERS = ("", "nan", "null", "none", "n/a")


def count_text_inconsistencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null placeholders (``disguised_missing``) and ``spelling_variants`` per string ``feature``.

    Values are normalized by trimming spaces and lowercasing ASCII letters. All but the most frequent spelling
    of each normalized value count as variants. Features with no non-null values are omitted.
    """
    normalized_value = F.translate(
        F.trim("value"), ascii_uppercase, ascii_lowercase
    ).alias("base")
    value_counts_df = (
        unpivot_columns(df, columns, "string")
        .dropna()
        .groupBy("feature", "value")
        .count()
    )
    normalized_counts_df = value_counts_df.groupBy("feature", normalized_value).agg(
        F.sum("count").alias("rows"), F.max("count").alias("commonest")
    )
    is_missing = F.col("base").isin(*NULL_PLACEHOLDERS)
    return normalized_counts_df.groupBy("feature").agg(
        F.sum(F.when(is_missing, F.col("rows")).otherwise(0)).alias(
            "disguised_missing"
        ),
        F.sum(
            F.when(is_missing, 0).otherwise(F.col("rows") - F.col("commonest"))
        ).alias("spelling_variants"),
    )


def conflicting_labels(df: DataFrame, features: Sequence[str], target: str) -> int:
    """Count labelled rows whose features match those of a row with the opposite label."""
    label = encode_yes_no(df, target)
    label_stats_df = df.groupBy(*features).agg(
        F.count(label).alias("rows"), (F.min(label) < F.max(label)).alias("mixed")
    )
    return label_stats_df.filter("mixed").agg(F.sum("rows")).first()[0] or 0


def shared_ids(df: DataFrame, key: str) -> int:
    """Count rows that share a non-null key with a non-identical row."""
    distinct_rows_df = (
        df.dropna(subset=[key]).groupBy(df.columns).agg(F.count("*").alias("_copies"))
    )
    key_counts_df = distinct_rows_df.groupBy(key).agg(
        F.sum("_copies").alias("rows"), F.count("*").alias("kinds")
    )
    return key_counts_df.filter("kinds > 1").agg(F.sum("rows")).first()[0] or 0
