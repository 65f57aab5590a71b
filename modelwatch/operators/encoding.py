"""Ordinal and one-hot encoding of categorical columns, fitted once and applied to new data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.functions.columns import flag, map_lookup, total
from modelwatch.operators.joins import join_lookup
from modelwatch.operators.ordering import add_row_index
from modelwatch.operators.statistics import unpivot_columns
from modelwatch.runtime import materialize
from modelwatch.storage.tables import Table

UNKNOWN_CODE = -1
NULL_CATEGORY = "nan"

# Columns within both limits are encoded with an inline literal during the scan; the rest use a join.
_MAX_INLINE_CATEGORIES = 256
_MAX_INLINE_CHARACTERS = 2048


@dataclass(frozen=True)
class CategoryCodes:
    """A lookup table (``column_name``, ``category``, ``code``) indexing each column's values in lexicographic order.

    Nulls are treated as the string ``nan`` in the ``null_as_category`` columns and have no code elsewhere.
    """

    dictionary: DataFrame
    columns: Sequence[str]
    null_as_category: Sequence[str] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], null_as_category: Sequence[str] = ()
    ) -> CategoryCodes:
        return cls.of(
            distinct_categories(df, columns, null_as_category),
            columns,
            null_as_category,
        )

    @classmethod
    def of(
        cls,
        categories_df: DataFrame,
        columns: Sequence[str],
        null_as_category: Sequence[str] = (),
    ) -> CategoryCodes:
        """Build the codes from a precomputed ``distinct_categories`` result."""
        indexed_df = add_row_index(categories_df, ["column_name"], ["category"], "code")
        dictionary_df = indexed_df.withColumn("code", F.col("code").cast("int"))
        return cls(materialize(dictionary_df), tuple(columns), tuple(null_as_category))

    def save(self, table: Table) -> None:
        table.replace(
            self.dictionary,
            note={"columns": self.columns, "null_as_category": self.null_as_category},
        )

    @classmethod
    def load(cls, table: Table) -> CategoryCodes:
        return cls(table.read(), **table.note())

    def encode(self, df: DataFrame, unseen_count: str | None = None) -> DataFrame:
        """Replace each category with its code, or -1 if it has none.

        ``unseen_count`` names an optional output column counting the unseen non-null categories in each row.
        """
        df = self._with_codes(df)
        encoded_cols = {
            name: F.coalesce(_code_column_name(name), F.lit(UNKNOWN_CODE))
            for name in self.columns
        }
        if unseen_count:
            unseen_flags = (
                flag(F.isnotnull(name) & F.isnull(_code_column_name(name)))
                for name in self.columns
            )
            encoded_cols[unseen_count] = total(unseen_flags)
        return df.withColumns(encoded_cols).drop(*map(_code_column_name, self.columns))

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add a sparse one-hot vector as ``width`` (its size) and ``ones`` (its sorted non-zero indices)."""
        indices = F.array(
            *(
                F.col(_code_column_name(name)) + self._offsets[name]
                for name in self.columns
            )
        )
        vector_cols = {
            "width": F.lit(sum(self._sizes.values())),
            "ones": F.array_compact(indices),
        }
        return (
            self._with_codes(df)
            .withColumns(vector_cols)
            .drop(*map(_code_column_name, self.columns))
        )

    def indicators(self) -> DataFrame:
        """Return the ``position`` and ``name`` (column_value) of every feature produced by ``one_hot``."""
        return self.dictionary.select(
            (map_lookup(self._offsets, "column_name", "int") + F.col("code")).alias(
                "position"
            ),
            F.concat_ws("_", "column_name", "category").alias("name"),
        )

    def _with_codes(self, df: DataFrame) -> DataFrame:
        df = _fill_null_categories(df, self.null_as_category)
        df = df.withColumns(
            {
                _code_column_name(name): _inlined_code(name, codes)
                for name, codes in self._inlined.items()
            }
        )
        for name in self.columns:
            if name not in self._inlined:
                entries_df = self.dictionary.filter(F.col("column_name") == name)
                lookup_df = entries_df.select(
                    F.col("category").alias(name),
                    F.col("code").alias(_code_column_name(name)),
                )
                df = join_lookup(df, lookup_df, name).select(
                    *df.columns, _code_column_name(name)
                )
        return df

    @cached_property
    def _inlined(self) -> dict[str, dict[str, int]]:
        """Category-to-code mappings small enough to inline. Larger mappings are never collected in full."""
        within_limits = (F.col("code") < _MAX_INLINE_CATEGORIES) & (
            F.length("category") <= _MAX_INLINE_CHARACTERS
        )
        capped_df = self.dictionary.filter(F.col("code") <= _MAX_INLINE_CATEGORIES)
        codes = {name: {} for name in self.columns}
        for name, category, code in capped_df.select(
            "column_name", F.when(within_limits, F.col("category")), "code"
        ).collect():
            codes[name][category] = code
        return {name: entries for name, entries in codes.items() if None not in entries}

    @cached_property
    def _sizes(self) -> dict[str, int]:
        cardinalities = dict(self.dictionary.groupBy("column_name").count().collect())
        return {name: cardinalities.get(name, 0) for name in self.columns}

    @cached_property
    def _offsets(self) -> dict[str, int]:
        return dict(zip(self.columns, accumulate(self._sizes.values(), initial=0)))


def distinct_categories(
    df: DataFrame,
    columns: Sequence[str],
    null_as_category: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct (``column_name``, ``category``) pairs in each group."""
    unpivoted_df = unpivot_columns(
        _fill_null_categories(df, null_as_category), columns, "string", by
    )
    return (
        unpivoted_df.toDF(*by, "column_name", "category")
        .dropna(subset="category")
        .distinct()
    )


def _code_column_name(column: str) -> str:
    return f"_code_{column}"


def _inlined_code(column: str, codes: Mapping[str, int]) -> Column:
    """Return an expression for the column's code, or null if it has none.

    Prefers ``find_in_set``: each map lookup generates a loop, and many of them exceed the JVM's compilation size limit.
    """
    if not codes or any("," in category for category in codes):
        return map_lookup(codes, column, "int")
    categories_csv = F.lit(",".join(sorted(codes, key=codes.get)))
    return F.nullifzero(F.find_in_set(F.col(column), categories_csv)) - 1


def _fill_null_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.fillna(NULL_CATEGORY, list(columns))
