"""Parse and validate delivered customer CSV files, resolving columns from each file's header.

The input has one row per file, with ``file_path`` and ``csv_text``. Parsing also accepts one row per line,
with ``file_path``, ``index`` and ``line``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.config import require_one_of
from modelwatch.functions import csv_text
from modelwatch.functions.columns import collection_literal, make_struct
from modelwatch.functions.numbers import is_integer_text, parse_integer, parse_number
from modelwatch.operators.joins import join_lookup
from modelwatch.runtime import ensure_min_parallelism
from modelwatch.schemas import CUSTOMER_COLUMNS, EXPORT_COLUMNS

DELIVERY_SCHEMA_DOCUMENT = str(Path(__file__).with_name("delivery_schema.json"))

_PARSERS = {
    "senior_citizen": parse_integer,
    "tenure": parse_integer,
    "monthly_charges": parse_number,
    "total_charges": parse_number,
}
_TYPE_VALIDATORS = {
    "string": lambda text: F.lit(True),
    "integer": is_integer_text,
    "number": lambda text: parse_number(text).isNotNull(),
}


@dataclass(frozen=True)
class DeclaredField:
    name: str
    data_type: str
    required: bool


def parse_declared_fields(json_schema: Mapping[str, Any]) -> list[DeclaredField]:
    """Parse field definitions from a JSON Schema's ``properties``, their ``type``, and its ``required`` list."""
    for name, spec in json_schema["properties"].items():
        require_one_of(f"type of {name}", spec["type"], _TYPE_VALIDATORS)
    required = json_schema.get("required", ())
    return [
        DeclaredField(name, spec["type"], name in required)
        for name, spec in json_schema["properties"].items()
    ]


def _with_header(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn(
        "header", _parse_header_names(csv_text.header_line(F.col("csv_text")))
    )


def _parse_header_names(line: Column) -> Column:
    return F.when(
        line != "", F.transform(csv_text.fields(line), lambda name: F.trim(name))
    ).otherwise(F.array())


def _header_positions(column_names: Sequence[str]) -> Column:
    """Return each column's 1-based position in the header, or null if it is missing or duplicated."""

    def find_position(name: Column) -> Column:
        is_unique = F.size(F.array_remove("header", name)) == F.size("header") - 1
        return F.when(is_unique, F.array_position("header", name).cast("int"))

    return F.transform(
        collection_literal(list(column_names), "array<string>"), find_position
    )


def _explode_data_lines(files_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return one row per non-empty ``line`` after the header, plus one file-level row with a null line.

    ``positions`` holds the header positions of the requested columns and ``cells`` their raw values, null if empty.
    ``aligned`` indicates whether the line's field count matches the header's; it is null for malformed quoting.
    """
    header_cols = F.size("header").alias("width"), _header_positions(
        column_names
    ).alias("positions")
    if "csv_text" in files_df.columns:
        text = F.col("csv_text")
        header_index = csv_text.header_index(text).alias("header_index")
        headers_df = _with_header(files_df).select(
            "file_path", text, *header_cols, header_index
        )
        lines_df = headers_df.select(
            "*", F.posexplode(csv_text.lines(text)).alias("index", "line")
        ).drop("csv_text")
    else:
        first_lines_df = files_df.groupBy("file_path").agg(
            F.expr("min(struct(line = '', index, line)) as first")
        )
        headers_df = first_lines_df.withColumn(
            "header", _parse_header_names(F.col("first.line"))
        )
        lines_df = join_lookup(
            files_df,
            headers_df.select(
                "file_path", *header_cols, F.expr("first.index as header_index")
            ),
            "file_path",
        )
    line = F.col("line")
    return (
        ensure_min_parallelism(
            lines_df.filter(
                "index = header_index or index > header_index and line != ''"
            )
        )
        .withColumn("line", F.expr("if(index = header_index, null, line)"))
        .withColumn(
            "fields", F.when(csv_text.has_sound_quoting(line), csv_text.fields(line))
        )
        .selectExpr(
            "file_path",
            "index + 1 as line_number",
            "line",
            "positions",
            "transform(positions, position -> nullif(get(fields, position - 1), '')) as cells",
            "array_size(fields) = width as aligned",
        )
    )


def parse_customers(files_df: DataFrame) -> DataFrame:
    """Parse each data line into typed customer columns, with a rejection ``reason`` for invalid lines and files.

    A file whose header lacks or duplicates an expected column produces a single row with a null line.
    """
    has_invalid_header = F.array_contains(F.transform("positions", F.isnull), True)
    lines_df = _explode_data_lines(files_df, list(EXPORT_COLUMNS)).filter(
        has_invalid_header == F.isnull("line")
    )
    raw_cols = {
        name: F.get("cells", index) for index, name in enumerate(CUSTOMER_COLUMNS)
    }
    parsed_cols = {
        name: _PARSERS[name](text) if name in _PARSERS else text
        for name, text in raw_cols.items()
    }
    rejection_reason = (
        F.when(F.isnull("line"), "unusable_header")
        .when(F.isnull("aligned"), "broken_quoting")
        .when(~F.col("aligned"), "wrong_field_count")
        .when(F.isnull("senior_citizen"), "invalid_senior_citizen")
        .when(F.isnull("tenure"), "invalid_tenure")
        .when(
            F.isnull("monthly_charges") & raw_cols["monthly_charges"].isNotNull(),
            "invalid_monthly_charges",
        )
    )
    return (
        lines_df.withColumns(parsed_cols)
        .withColumn("reason", rejection_reason)
        .selectExpr(
            "file_path",
            "line_number",
            "if(reason is null, null, line) as line",
            "reason",
            *CUSTOMER_COLUMNS,
        )
    )


def check_headers(files_df: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Report each file's data line count, its missing, unexpected and duplicate columns, and a ``verdict``."""
    expected = collection_literal(sorted(expected_columns), "array<string>")
    data_lines = F.slice(
        csv_text.lines(F.col("csv_text")),
        csv_text.header_index(F.col("csv_text")) + 2,
        2**30,
    )
    duplicates = F.filter(
        expected,
        lambda name: F.size(F.array_remove("header", name)) < F.size("header") - 1,
    )
    verdict = (
        F.when(F.size("missing_columns") + F.size("repeated_columns") > 0, "error")
        .when(F.col("data_lines") == 0, "empty")
        .when(F.size("unexpected_columns") > 0, "warning")
        .otherwise("ok")
    )
    return (
        _with_header(files_df)
        .select(
            "file_path",
            F.size(F.array_remove(data_lines, "")).cast("bigint").alias("data_lines"),
            F.array_except(expected, "header").alias("missing_columns"),
            F.sort_array(F.array_except("header", expected)).alias(
                "unexpected_columns"
            ),
            duplicates.alias("repeated_columns"),
        )
        .withColumn("verdict", verdict)
    )


def check_fields(
    files_df: DataFrame, declared_fields: Sequence[DeclaredField]
) -> DataFrame:
    """Count ``checked``, ``blank`` and ``mistyped`` values per file and declared field found once in its header."""

    def build_field_stats(index: int, field: DeclaredField) -> Column:
        text = F.when(
            F.col("aligned"), F.coalesce(F.trim(F.get("cells", index)), F.lit(""))
        )
        return make_struct(
            field=field.name,
            required=field.required,
            named=F.expr(f"bool_or(positions[{index}] is not null)"),
            checked=F.count_if("aligned"),
            blank=F.count_if(text == ""),
            mistyped=F.count_if(
                (text != "") & ~_TYPE_VALIDATORS[field.data_type](text)
            ),
        )

    return (
        _explode_data_lines(files_df, [field.name for field in declared_fields])
        .groupBy("file_path")
        .agg(
            F.array(
                *(
                    build_field_stats(index, field)
                    for index, field in enumerate(declared_fields)
                )
            ).alias("tallies")
        )
        .select("file_path", F.inline("tallies"))
        .filter("named")
        .withColumn("passed", F.expr("mistyped = 0 and (blank = 0 or not required)"))
        .drop("named", "required")
    )
