"""Batch and streaming readers for the input tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelwatch.config import StreamSettings
from modelwatch.operators.cleaning import require_columns, standardise_column_names
from modelwatch.operators.joins import join_lookup
from modelwatch.runtime import records_to_dataframe, materialize
from modelwatch.schemas import CUSTOMER_COLUMNS, TABLE_SCHEMAS
from modelwatch.storage import files
from modelwatch.storage.tables import Table

_EXTRACT_SUFFIXES = (".parquet", ".csv", "")


def _resolve_table_path(
    spark: SparkSession,
    data_dir: str,
    name: str,
    suffixes: Sequence[str] = (".parquet",),
) -> str:
    """Return the table's first existing candidate path, which may be a file or a directory."""
    candidate_paths = [
        f"{str(data_dir).rstrip('/')}/{name}{suffix}" for suffix in suffixes
    ]
    resolved_path = next(
        (path for path in candidate_paths if files.exists(spark, path)), None
    )
    if resolved_path is None:
        raise FileNotFoundError(f"input table not found: {candidate_paths[0]}")
    return resolved_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, or else the stored table ``NAME``, with its declared schema. Raise if neither exists."""
    path = _resolve_table_path(spark, data_dir, name, (".parquet", ""))
    if path.endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return Table(spark, path).read().to(StructType.fromDDL(TABLE_SCHEMAS[name]))


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer table without enforcing the declared schema.

    The source is ``subscribers.parquet``, ``subscribers.csv`` with the same header as a delivered file, or the
    ``subscribers`` table written by ingestion.
    """
    path = _resolve_table_path(spark, data_dir, "subscribers", _EXTRACT_SUFFIXES)
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return (
        standardise_column_names(read_csv(spark, path))
        if path.endswith(".csv")
        else Table(spark, path).read()
    )


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the expected columns of the customer table. Raise if any is missing."""
    return require_columns(read_extract(spark, data_dir), CUSTOMER_COLUMNS).selectExpr(
        *CUSTOMER_COLUMNS
    )


def compute_extract_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash the paths, sizes and modification times of the customer table's files without reading their content."""
    path = _resolve_table_path(spark, data_dir, "subscribers", _EXTRACT_SUFFIXES)
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, settings: StreamSettings
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    escaped_path = re.sub(
        r"([\\*?\[\]{}])", r"\\\1", _resolve_table_path(spark, data_dir, name)
    )
    # A plain path must be a directory, whereas a glob can also match a single file.
    glob_pattern = escaped_path.removesuffix("parquet") + "{parquet}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if settings.files_per_batch:
        return reader.option("maxFilesPerTrigger", settings.files_per_batch).parquet(
            glob_pattern
        )
    return reader.option("maxBytesPerTrigger", settings.bytes_per_batch).parquet(
        glob_pattern
    )


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read UTF-8 CSV files that share a schema, inferring it if none is given. Fail on any malformed line."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        inferSchema=schema is None,
        escape='"',
        mode="FAILFAST",
    )


def read_whole_files(
    spark: SparkSession, input_dir: str, glob_pattern: str
) -> DataFrame:
    """Recursively read one row per matching file, with its path, modification time and text.

    ``file_path`` is relative to the parent of ``input_dir``.
    """
    if not files.exists(spark, input_dir):
        raise FileNotFoundError(f"input folder not found: {input_dir}")
    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    return files_df.select(
        _relative_file_path(spark, input_dir, F.col("path")),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("content").cast("string").alias("text"),
    )


def read_lines(spark: SparkSession, input_dir: str, glob_pattern: str) -> DataFrame:
    """Recursively read matching files into one row per ``line``, with its ``file_path`` and 0-based ``index``.

    Large files are split into blocks and read in parallel. Only per-block line counts are shuffled to number
    the lines. A zero-byte file produces one empty line.
    """
    if not files.exists(spark, input_dir):
        raise FileNotFoundError(f"input folder not found: {input_dir}")
    raw_df = spark.read.text(
        input_dir, lineSep="\n", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    lines_df = materialize(
        raw_df.select(
            F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
                "block"
            ),
            F.monotonically_increasing_id().alias("row"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    blocks_df = lines_df.groupBy("block").agg(
        F.max("row").alias("last_row"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("block.file_path").orderBy("block.file_block_start")
    )
    relative_path = _relative_file_path(
        spark, input_dir, _uri_to_path("block.file_path")
    )
    offsets_df = blocks_df.select(
        "block",
        relative_path,
        (cumulative_lines - F.col("last_row") - 1).alias("shift"),
    )
    indexed_df = join_lookup(lines_df, offsets_df, "block").selectExpr(
        "file_path", "row + shift as index", "line"
    )

    # Spark's readers skip empty files, so recover them from the input file listing.
    files_df = records_to_dataframe(
        spark, ({"uri": uri} for uri in raw_df.inputFiles()), "uri string"
    )
    empty_files_df = files_df.select(
        _relative_file_path(spark, input_dir, _uri_to_path("uri"))
    ).join(offsets_df, "file_path", "left_anti")
    return indexed_df.unionByName(
        empty_files_df.selectExpr("file_path", "0L as index", "'' as line")
    )


def _uri_to_path(uri_col: str) -> Column:
    return F.url_decode(
        F.replace(
            F.regexp_replace(uri_col, r"^(\w+):///", "$1:/"), F.lit("+"), F.lit("%2B")
        )
    )


def _relative_file_path(spark: SparkSession, input_dir: str, path: Column) -> Column:
    parent_dir = files.qualify_path(spark, input_dir).rpartition("/")[0]
    return F.substr(path, F.lit(len(parent_dir) + 2)).alias("file_path")
