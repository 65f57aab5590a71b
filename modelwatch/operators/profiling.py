"""Data profiling: nulls, distinct values, duplicates, distributions and correlations."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, NumericType

from modelwatch.functions.columns import map_lookup, quoted, row_hash, sql_text
from modelwatch.functions.numbers import settled
from modelwatch.operators.cleaning import (
    FLOAT_TYPES,
    columns_of_type,
    common_columns,
    nan_to_null,
)
from modelwatch.operators.ordering import add_running_aggregates
from modelwatch.operators.statistics import (
    VALUE_COLUMNS,
    ColumnSummary,
    compute_co_moments,
    is_present,
    unpivot_columns,
    summarize,
    value_counts,
)
from modelwatch.runtime import run_concurrently, records_to_dataframe, collect_records
from modelwatch.schemas import LABEL_COLUMN

PROFILE_SCHEMA = (
    "column_name string, data_type string, row_count bigint, null_count bigint, null_percent double, "
    "distinct_count bigint, distinct_with_null bigint, kind string, duplicate_rows bigint"
)
DESCRIPTION_SCHEMA = (
    "column_name string, value_count bigint, missing_count bigint, mean double, std double, "
    "minimum double, q25 double, q50 double, q75 double, maximum double"
)
MAX_DISCRETE_VALUES = 10


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Count duplicate rows (total minus distinct, treating nulls as equal) as a single-value DataFrame.

    Only a 128-bit hash per row is shuffled; the collision probability is below 1e-14 for a trillion rows.
    """
    hash_counts = df.groupBy(row_hash(df.columns, 1), row_hash(df.columns, 2)).count()
    return hash_counts.selectExpr("coalesce(sum(count - 1), 0) as duplicate_rows")


def _count_all_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run ``value_counts`` on all columns not in ``by``. Longs are counted as strings, as doubles lose precision."""
    numeric_cols = [
        name
        for name in columns_of_type(df, (IntegerType, *FLOAT_TYPES))
        if name not in by
    ]
    string_cols = [name for name in df.columns if name not in (*numeric_cols, *by)]
    return value_counts(df, numeric_cols, string_cols, by)


def compute_column_profiles(df: DataFrame) -> list[dict[str, Any]]:
    """Return one ``PROFILE_SCHEMA`` record per column. Counts are exact, and NaN is treated as null."""
    df = nan_to_null(df)
    per_column = _count_all_values(df).groupBy("feature")
    counts_df = per_column.agg(
        F.sum("row_count"),
        F.sum(F.when(~is_present(), F.col("row_count"))),
        F.count("*"),
    )
    count_rows, ((duplicate_count,),) = run_concurrently(
        df.sparkSession, counts_df.collect, duplicate_rows(df).collect
    )
    column_stats = {
        name: (row_count, null_count or 0, distinct_with_null)
        for name, row_count, null_count, distinct_with_null in count_rows
    }
    numeric_cols = columns_of_type(df, NumericType)
    profiles = []
    for name, data_type in df.dtypes:
        row_count, null_count, distinct_with_null = column_stats.get(name, (0, 0, 0))
        distinct_count = distinct_with_null - bool(null_count)
        profiles.append(
            {
                "column_name": name,
                "data_type": data_type,
                "row_count": row_count,
                "null_count": null_count,
                "null_percent": 100 * null_count / row_count if row_count else None,
                "distinct_count": distinct_count,
                "distinct_with_null": distinct_with_null,
                "kind": (
                    "numerical"
                    if name in numeric_cols and distinct_count > MAX_DISCRETE_VALUES
                    else "categorical"
                ),
                "duplicate_rows": duplicate_count,
            }
        )
    return profiles


def build_table_profile(profiles: Sequence[Mapping[str, Any]]) -> dict[str, Any]:
    """Combine column profiles into one document with table-level statistics."""
    table_stats = {name: profiles[0][name] for name in ("row_count", "duplicate_rows")}
    cell_count = table_stats["row_count"] * len(profiles)
    return {
        **table_stats,
        "columns_per_type": dict(Counter(profile["data_type"] for profile in profiles)),
        "null_cell_share": (
            sum(profile["null_count"] for profile in profiles) / cell_count
            if cell_count
            else None
        ),
        "columns": [
            {key: value for key, value in profile.items() if key not in table_stats}
            for profile in profiles
        ],
    }


def null_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``data_type``, ``row_count`` and ``null_count`` per group and ``column_name`` in a single scan."""
    dtypes = dict(df.dtypes)
    structs_sql = ", ".join(
        f"struct({sql_text(name)} as column_name, {sql_text(dtypes[name])} as data_type, "
        f"count(*) as row_count, count_if({quoted(name)} is null) as null_count)"
        for name in columns
    )
    return (
        df.groupBy(*by)
        .agg(F.expr(f"array({structs_sql})").alias("_columns"))
        .select(*by, F.inline("_columns"))
    )


def describe(df: DataFrame, columns: Sequence[str]) -> list[dict[str, Any]]:
    """Return exact ``DESCRIPTION_SCHEMA`` statistics for numeric columns, using the sample standard deviation."""
    return [
        {
            "column_name": name,
            "value_count": summary.count,
            "missing_count": summary.missing,
            "mean": summary.mean,
            "std": summary.sample_std,
            "minimum": summary.minimum,
            **dict(zip(("q25", "q50", "q75"), summary.quantiles(4))),
            "maximum": summary.maximum,
        }
        for name, summary in summarize(df, columns, parts=4).items()
    ]


def rank_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null category's count, share of its column and rank by descending frequency."""
    ranked_df = add_running_aggregates(
        value_counts(df, texts=columns).filter("text is not null"),
        ["feature"],
        [F.desc("row_count"), "text"],
        sum_before={"ahead": F.lit(1)},
        totals={"size": "row_count"},
    )
    return ranked_df.selectExpr(
        "feature as column_name",
        "text as category",
        "row_count",
        "row_count / size as share",
        "int(ahead + 1) as category_rank",
    )


def commonest_values(
    df: DataFrame, columns: Sequence[str], top_n: int = 10
) -> dict[str, dict[str, int]]:
    """Collect the ``top_n`` most frequent values of each column with their counts, for reports."""
    top_records = collect_records(
        rank_categories(df, columns).filter(F.col("category_rank") <= top_n)
    )
    top_values = {name: {} for name in columns}
    for record in sorted(top_records, key=lambda record: record["category_rank"]):
        top_values[record["column_name"]][record["category"]] = record["row_count"]
    return top_values


def compute_rates_by_segment(
    df: DataFrame, is_positive: Column, segment_cols: Sequence[str]
) -> DataFrame:
    """Roll up ``row_count``, ``positives`` and ``rate`` by segment; ``depth`` is the number of grouping columns.

    Rolled-up columns are shown as ``*`` and null values as ``(null)``.
    """
    segment_counts = (
        df.withColumns(
            {
                name: F.coalesce(F.col(name).cast("string"), F.lit("(null)"))
                for name in segment_cols
            }
        )
        .groupBy(*segment_cols)
        .agg(
            F.count("*").alias("row_count"), F.count_if(is_positive).alias("positives")
        )
    )
    rollup_df = segment_counts.rollup(*segment_cols).agg(
        (len(segment_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("row_count").alias("row_count"),
        F.sum("positives").alias("positives"),
    )
    rate = F.expr("positives / row_count as rate")
    return rollup_df.fillna("*", list(segment_cols)).select(
        "depth", *segment_cols, "row_count", "positives", rate
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using pairwise-complete rows."""
    return records_to_dataframe(
        df.sparkSession,
        (
            {
                "column_a": a,
                "column_b": b,
                "pair_count": moments.count,
                "correlation": moments.correlation,
            }
            for (a, b), moments in compute_co_moments(df, columns).items()
        ),
        "column_a string, column_b string, pair_count bigint, correlation double",
    )


def compute_class_histograms(
    df: DataFrame, summaries: Mapping[str, ColumnSummary], num_bins: int
) -> DataFrame:
    """Count label ``positives`` and ``negatives`` per feature and non-empty, equal-width ``bin``."""
    min_value = map_lookup(
        {name: summary.minimum for name, summary in summaries.items()},
        "feature",
        "double",
    )
    max_value = map_lookup(
        {name: summary.maximum for name, summary in summaries.items()},
        "feature",
        "double",
    )
    scaled_value = F.try_divide(
        num_bins * (F.col("value") - min_value), max_value - min_value
    )
    bin_index = F.least(
        F.coalesce(F.floor(settled(scaled_value)), F.lit(0)), F.lit(num_bins - 1)
    ).cast("int")
    return (
        unpivot_columns(df, list(summaries), "double", keep=[LABEL_COLUMN])
        .dropna()
        .groupBy("feature", bin_index.alias("bin"))
        .agg(
            F.count_if(F.col(LABEL_COLUMN) == 1).alias("positives"),
            F.count_if(F.col(LABEL_COLUMN) == 0).alias("negatives"),
        )
        .withColumns(
            {"lowest": min_value, "bin_width": (max_value - min_value) / num_bins}
        )
    )


def compare_tables(reference_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare row, duplicate, missing and distinct counts per shared column, and count the new values."""
    columns = common_columns(reference_df, current_df)
    sides = {
        "reference": nan_to_null(reference_df.select(columns)),
        "current": nan_to_null(current_df.select(columns)),
    }
    combined_df = (
        sides["reference"]
        .withColumn("_side", F.lit(0))
        .unionByName(sides["current"].withColumn("_side", F.lit(1)))
    )
    counts_df = (
        _count_all_values(combined_df, ["_side"])
        .groupBy("feature", *VALUE_COLUMNS)
        .agg(
            *(
                F.expr(f"sum(if(_side = {index}, row_count, 0)) as {side}")
                for index, side in enumerate(sides)
            )
        )
        .withColumn("present", is_present())
    )
    # Placeholders guarantee one output row per column even if both tables are empty.
    placeholders = records_to_dataframe(
        reference_df.sparkSession,
        (
            {"feature": name, "reference": 0, "current": 0, "present": False}
            for name in columns
        ),
        "feature string, reference bigint, current bigint, present boolean",
    )
    agg_exprs = []
    for side, df in sides.items():
        agg_exprs += [
            F.expr(f"sum({side}) as {side}_rows"),
            duplicate_rows(df).scalar().alias(f"{side}_duplicates"),
            F.expr(f"sum(if(present, 0, {side})) as {side}_missing"),
            F.expr(f"count_if(present and {side} > 0) as {side}_distinct"),
        ]
    return (
        counts_df.drop(*VALUE_COLUMNS)
        .unionByName(placeholders)
        .groupBy(F.col("feature").alias("column_name"))
        .agg(*agg_exprs, F.expr("count_if(present and reference = 0) as new_values"))
    )
