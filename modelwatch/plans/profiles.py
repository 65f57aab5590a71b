"""Data profiling jobs for the customer table and prediction log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import ValidationRules
from modelwatch.functions.numbers import as_probability
from modelwatch.operators import profiling
from modelwatch.operators.cleaning import (
    select_labelled_rows,
    parse_numeric_columns,
    encode_yes_no,
)
from modelwatch.operators.statistics import summarize
from modelwatch.operators.validation import imbalance
from modelwatch.runtime import records_to_dataframe
from modelwatch.schemas import (
    CATEGORICAL_FEATURES,
    CONTINUOUS_FEATURES,
    NUMERIC_FEATURES,
    TARGET_COLUMN,
)
from modelwatch.sources.inputs import read_customers, read_extract, read_table
from modelwatch.storage.tables import OutputFolder

# These sketch sizes give a 0.8% standard error for distinct counts and at most 0.1% rank error for quantiles.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000


def profile_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile each customer column's type, nulls, distinct values and role, and write ``profile`` as JSON."""
    profiles = profiling.compute_column_profiles(read_extract(spark, data_dir))
    OutputFolder(spark, output).document("profile").write(
        profiling.build_table_profile(profiles)
    )
    return records_to_dataframe(spark, profiles, profiling.PROFILE_SCHEMA)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts, moments and quartiles for the numeric customer columns."""
    customers = parse_numeric_columns(read_customers(spark, data_dir))
    return records_to_dataframe(
        spark,
        profiling.describe(customers, NUMERIC_FEATURES),
        profiling.DESCRIPTION_SCHEMA,
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the categorical columns and the target."""
    return profiling.rank_categories(
        read_customers(spark, data_dir), (*CATEGORICAL_FEATURES, TARGET_COLUMN)
    )


def churn_rate_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: Sequence[str] = ("contract", "internet_service"),
    rules: ValidationRules = ValidationRules(),
) -> DataFrame:
    """Compute churn rate and class imbalance overall and at each rollup level of ``segments``."""
    customers = read_customers(spark, data_dir).dropna(subset=[TARGET_COLUMN])
    return (
        profiling.compute_rates_by_segment(
            customers, encode_yes_no(customers) == 1, segments
        )
        .withColumnsRenamed(
            {"row_count": "customers", "positives": "churned", "rate": "churn_rate"}
        )
        .withColumn("imbalance", imbalance(F.col("churn_rate"), rules))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric customer columns and churn."""
    customers = parse_numeric_columns(read_customers(spark, data_dir))
    return profiling.compute_correlations(
        customers.withColumn(TARGET_COLUMN, encode_yes_no(customers)),
        (*NUMERIC_FEATURES, TARGET_COLUMN),
    )


def histogram_by_churn(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Compute histograms of tenure and charges for churned and retained customers."""
    customers = select_labelled_rows(
        parse_numeric_columns(read_customers(spark, data_dir))
    )
    histograms = profiling.compute_class_histograms(
        customers, summarize(customers, CONTINUOUS_FEATURES), bins
    )
    return histograms.selectExpr(
        "feature",
        "bin",
        "lowest",
        "bin_width",
        "positives as churned",
        "negatives as stayed",
    )


def profile_predictions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, score quartiles and median latency per model in a single pass using sketches."""
    distinct_customers = F.hll_sketch_estimate(
        F.hll_sketch_agg("customer_id", _DISTINCT_SKETCH_BITS)
    )
    return (
        read_table(spark, data_dir, "prediction_log")
        .groupBy("model_id")
        .agg(
            F.count("*").alias("row_count"),
            distinct_customers.alias("distinct_customers"),
            F.percentile_approx(
                as_probability("probability"), [0.25, 0.5, 0.75], _QUANTILE_ACCURACY
            ).alias("scores"),
            F.percentile_approx("latency_ms", 0.5, _QUANTILE_ACCURACY).alias(
                "latency_q50"
            ),
        )
        .selectExpr(
            "model_id",
            "row_count",
            "distinct_customers",
            "scores[0] as score_q25",
            "scores[1] as score_q50",
            "scores[2] as score_q75",
            "latency_q50",
        )
    )
