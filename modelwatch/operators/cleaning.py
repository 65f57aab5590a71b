"""Raw data cleaning: column names, null handling, numeric parsing, label encoding and deduplication."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from modelwatch.functions.columns import quoted
from modelwatch.functions.numbers import finite, parse_number
from modelwatch.schemas import (
    EXPORT_COLUMNS,
    LABEL_COLUMN,
    NUMERIC_FEATURES,
    TARGET_COLUMN,
)

FLOAT_TYPES = (FloatType, DoubleType)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"the input lacks the columns {', '.join(missing_cols)}")
    return df


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"there are no {description}")
    return df


def columns_of_type(
    df: DataFrame, data_type: type[DataType] | tuple[type[DataType], ...]
) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def common_columns(left_df: DataFrame, right_df: DataFrame) -> list[str]:
    return [name for name in left_df.columns if name in right_df.columns]


def standardise_column_names(
    df: DataFrame, column_mapping: Mapping[str, str] = EXPORT_COLUMNS
) -> DataFrame:
    """Trim column names and apply ``column_mapping``. Raise ``ValueError`` if the resulting names collide."""
    names = [column_mapping.get(name.strip(), name.strip()) for name in df.columns]
    duplicate_names = [name for name, count in Counter(names).items() if count > 1]
    if duplicate_names:
        raise ValueError(f"column names collide: {', '.join(duplicate_names)}")
    return df.toDF(*names)


def blank_to_null(df: DataFrame, placeholder: str = " ") -> DataFrame:
    """Replace strings that exactly match ``placeholder``, the extract's missing-value marker, with null."""
    return df.replace(placeholder, None)


def nan_to_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.nanvl(quoted(name), F.lit(None))
            for name in columns_of_type(df, FLOAT_TYPES)
        }
    )


def parse_numeric_columns(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Parse the given columns as numbers, skipping absent columns. Unparseable and non-finite values become null."""
    string_cols = columns_of_type(df, StringType)
    float_cols = columns_of_type(df, FLOAT_TYPES)
    return df.withColumns(
        {name: parse_number(quoted(name)) for name in columns if name in string_cols}
        | {name: finite(quoted(name)) for name in columns if name in float_cols}
    )


def cast_strictly(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns, failing the job on the first invalid value even when ANSI mode is disabled."""

    def cast_or_raise(name: str, data_type: str) -> Column:
        value = F.col(quoted(name))
        error_message = F.concat(
            F.lit(f"{name} holds a value that is no {data_type}: "),
            value.cast("string"),
        )
        return F.coalesce(
            value.try_cast(data_type),
            F.when(value.isNotNull(), F.raise_error(error_message)),
        )

    return df.withColumns(
        {
            name: cast_or_raise(name, data_type)
            for name, data_type in column_types.items()
        }
    )


def fill_unbilled_totals(df: DataFrame) -> DataFrame:
    """Fill null ``total_charges`` with 0 for customers in their first month, who have not paid anything yet."""
    return df.withColumn(
        "total_charges", F.coalesce("total_charges", F.when(F.col("tenure") == 0, 0.0))
    )


def encode_yes_no(df: DataFrame, column: str = TARGET_COLUMN) -> Column:
    """Encode exact "Yes"/"No" matches as 1/0 and anything else as null. Non-string columns keep their 0/1 values."""
    value = F.col(column)
    if column in columns_of_type(df, StringType):
        return F.when(value == "Yes", 1).when(value == "No", 0)
    return F.when(value.cast("double").isin(0, 1), value.cast("int"))


def select_labelled_rows(df: DataFrame, target_col: str = TARGET_COLUMN) -> DataFrame:
    """Replace the target with a binary ``label`` column, dropping rows whose target is null or invalid."""
    return (
        df.withColumns({target_col: encode_yes_no(df, target_col)})
        .withColumnRenamed(target_col, LABEL_COLUMN)
        .dropna(subset=[LABEL_COLUMN])
    )


def deduplicate_by_key(df: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Select the key and the given columns, then deduplicate. Assumes rows with the same key are exact duplicates.

    Projecting first keeps the shuffle small, and duplicates within a partition are removed map-side.
    """
    return df.select(key, *columns).distinct()
