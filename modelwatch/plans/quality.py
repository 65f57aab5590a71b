"""Data quality checks for the customer table, scoring request batches and data feeds."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import ValidationRules
from modelwatch.operators import integrity, validation
from modelwatch.operators.joins import join_lookup
from modelwatch.runtime import run_concurrently, records_to_dataframe
from modelwatch.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    ID_COLUMN,
    NUMERIC_FEATURES,
    TARGET_COLUMN,
)
from modelwatch.sources.inputs import read_customers, read_extract, read_table
from modelwatch.storage.tables import OutputFolder

_INTEGRITY_SCHEMA = "check_name string, column_name string, affected_rows bigint, affected_share double, passed boolean"


def validate_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rules: ValidationRules = ValidationRules(),
) -> DataFrame:
    """Validate the customer table's schema, quality and distributions, and write a text ``validation_report``."""
    findings = validation.validate(read_extract(spark, data_dir), rules)
    OutputFolder(spark, output).document("validation_report", "txt").write_text(
        validation.format_report(findings)
    )
    return records_to_dataframe(spark, map(asdict, findings), validation.FINDING_SCHEMA)


def check_data_integrity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count customer rows with null placeholders, inconsistent spellings, conflicting labels or duplicate IDs.

    Writes the result of every check to ``integrity_report``.
    """
    customers_df = read_customers(spark, data_dir)
    string_columns = (*CATEGORICAL_FEATURES, TARGET_COLUMN)
    columns_by_check = {
        "disguised_missing": (*string_columns, "total_charges"),
        "spelling_variants": string_columns,
    }
    text_issues_df = integrity.count_text_inconsistencies(
        customers_df, columns_by_check["disguised_missing"]
    )
    row_count, text_issues, conflict_count, duplicate_id_count = run_concurrently(
        spark,
        customers_df.count,
        lambda: {row.feature: row for row in text_issues_df.collect()},
        lambda: integrity.conflicting_labels(customers_df, FEATURES, TARGET_COLUMN),
        lambda: integrity.shared_ids(customers_df, ID_COLUMN),
    )
    affected_counts = {
        (check, column): text_issues[column][check] if column in text_issues else 0
        for check in columns_by_check
        for column in columns_by_check[check]
    }
    affected_counts |= {
        ("conflicting_labels", TARGET_COLUMN): conflict_count,
        ("shared_ids", ID_COLUMN): duplicate_id_count,
    }
    findings = [
        {
            "check_name": check,
            "column_name": column,
            "affected_rows": count,
            "affected_share": count / max(row_count, 1),
            "passed": not count,
        }
        for (check, column), count in affected_counts.items()
    ]
    OutputFolder(spark, output).document("integrity_report").write(
        {"row_count": row_count, "checks": findings}
    )
    return records_to_dataframe(spark, findings, _INTEGRITY_SCHEMA)


def quality_test_suite(
    spark: SparkSession, data_dir: str, output: str | None = None, *, tolerated: int = 0
) -> DataFrame:
    """Run five standard checks on each request batch and write ``quality_tests`` and a per-batch ``quality_report``."""
    out = OutputFolder(spark, output)
    requests_df = read_table(spark, data_dir, "scoring_requests")
    results_df = out.table("quality_tests").replace(
        validation.run_standard_checks(
            requests_df, "batch_id", "request_id", FEATURES, NUMERIC_FEATURES, tolerated
        )
    )
    agg_exprs = (
        "count_if(passed) as passed",
        "count_if(not passed) as failed",
        "count(*) as total",
    )
    out.table("quality_report", file_format="json").replace(
        results_df.groupBy("batch_id").agg(*map(F.expr, agg_exprs))
    )
    return results_df


def gate_request_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rules: ValidationRules = ValidationRules(),
) -> DataFrame:
    """Validate each request batch against the range and missing-value rules before scoring.

    Writes ``batch_verdicts``. Rows from failed batches are quarantined in ``held_requests``. The rest go to
    ``requests_to_score``, which ``batch_inference`` reads when ``gated`` is set.
    """
    out = OutputFolder(spark, output)
    requests_df = read_table(spark, data_dir, "scoring_requests")
    results_df = out.table("batch_verdicts").replace(
        validation.batch_verdicts(
            requests_df, "batch_id", "request_id", FEATURES, rules
        )
    )
    failed_batches_df = results_df.filter("verdict = 'error'").select("batch_id")

    def write_requests(table_name: str, join_type: str) -> None:
        out.table(table_name).replace(
            join_lookup(requests_df, failed_batches_df, "batch_id", join_type)
            .select(requests_df.columns)
            .distinct()
        )

    run_concurrently(
        spark,
        lambda: write_requests("held_requests", "left_semi"),
        lambda: write_requests("requests_to_score", "left_anti"),
    )
    return results_df


def feed_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = datetime(2025, 5, 1),
    max_age_hours: float = 24,
) -> DataFrame:
    """Flag export folders and models whose latest data is older than ``max_age_hours`` at ``as_of``."""
    exports_df = read_table(spark, data_dir, "export_files").select(
        F.lit("export_files").alias("source_table"),
        F.regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("feed"),
        F.col("delivered_at").alias("seen_at"),
    )
    predictions_df = read_table(spark, data_dir, "prediction_log").selectExpr(
        "'prediction_log' as source_table", "model_id as feed", "scored_at as seen_at"
    )
    return validation.check_freshness(
        exports_df.unionByName(predictions_df),
        ["source_table", "feed"],
        "seen_at",
        as_of,
        max_age_hours,
    )
