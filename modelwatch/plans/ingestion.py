"""Validation and ingestion jobs for incoming customer CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelwatch.config import load_config_file
from modelwatch.operators import profiling
from modelwatch.operators.cleaning import fill_unbilled_totals
from modelwatch.runtime import run_concurrently, collect_records, scratch_tables
from modelwatch.schemas import (
    CATEGORICAL_FEATURES,
    CUSTOMER_COLUMNS,
    EXPORT_COLUMNS,
    NUMERIC_FEATURES,
    TARGET_COLUMN,
)
from modelwatch.sources import deliveries
from modelwatch.sources.inputs import read_lines, read_table
from modelwatch.storage.tables import OutputFolder


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each input file's header against the expected columns, ignoring column order."""
    return deliveries.check_headers(
        read_table(spark, data_dir, "export_files"), list(EXPORT_COLUMNS)
    )


def check_declared_types(
    spark: SparkSession,
    data_dir: str,
    *,
    schema_document: str = deliveries.DELIVERY_SCHEMA_DOCUMENT,
) -> DataFrame:
    """Validate each input file against a JSON Schema document, counting blank fields and type mismatches."""
    declared_fields = deliveries.parse_declared_fields(
        load_config_file(schema_document)
    )
    return deliveries.check_fields(
        read_table(spark, data_dir, "export_files"), declared_fields
    )


def ingest_export_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """Ingest the export files into a single typed, deduplicated table.

    Writes ``subscribers``, a ``quarantine`` table of rejected files and lines with their rejection reasons, and an
    ``ingestion_report``. A rerun replaces all three. The output can be used as a downstream job's ``data_dir``.
    """
    return _ingest(
        read_table(spark, data_dir, "export_files"),
        OutputFolder(spark, output),
        file_format,
    )


def ingest_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """Ingest ``.csv`` files of any size under ``data_dir``, with the same outputs as ``ingest_export_files``."""
    return _ingest(
        read_lines(spark, data_dir, "*.csv"), OutputFolder(spark, output), file_format
    )


def _ingest(
    files: DataFrame, output_folder: OutputFolder, file_format: str
) -> DataFrame:
    subscribers_table = output_folder.table("subscribers", file_format=file_format)
    with scratch_tables(output_folder.spark) as write_scratch_table:
        parsed_lines = write_scratch_table(deliveries.parse_customers(files))
        accepted_rows = parsed_lines.filter("reason is null").select(*CUSTOMER_COLUMNS)
        rejected_rows = parsed_lines.filter("reason is not null").drop(
            *CUSTOMER_COLUMNS
        )
        counts_by_reason, customers, _ = run_concurrently(
            output_folder.spark,
            lambda: dict(parsed_lines.groupBy("reason").count().collect()),
            lambda: subscribers_table.replace(
                fill_unbilled_totals(accepted_rows.distinct())
            ),
            lambda: output_folder.table("quarantine").replace(rejected_rows),
        )
    null_stats, numeric_stats, top_values = run_concurrently(
        output_folder.spark,
        lambda: collect_records(profiling.null_counts(customers, CUSTOMER_COLUMNS)),
        lambda: profiling.describe(customers, NUMERIC_FEATURES),
        lambda: profiling.commonest_values(
            customers, (*CATEGORICAL_FEATURES, TARGET_COLUMN)
        ),
    )
    accepted_count = counts_by_reason.pop(None, 0)
    row_count = null_stats[0]["row_count"]
    output_folder.document("ingestion_report").write(
        {
            "accepted_lines": accepted_count,
            "rejected": counts_by_reason,
            "duplicates_removed": accepted_count - row_count,
            "row_count": row_count,
            "columns": null_stats,
            "numeric_columns": numeric_stats,
            "commonest_values": top_values,
        }
    )
    return customers
