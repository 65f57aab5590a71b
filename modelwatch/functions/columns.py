"""Column helpers for quoting, literals, lookups and predicates."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or mapping; the optimizer parses it only once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_lookup(
    mapping: Mapping[str, Any], key: Column | str, value_type: str
) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    return F.try_element_at(
        collection_literal(dict(mapping), f"map<string, {value_type}>"), as_column(key)
    )


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Compute a 64-bit hash of the columns, including null indicators because ``xxhash64`` skips nulls."""
    return F.expr(
        f"xxhash64({int(seed)}, {', '.join(f'{name}, {name} is null' for name in map(quoted, columns))})"
    )


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return holds(condition).cast("int")


def total(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def matching(**filters: str | Sequence[str] | None) -> Column:
    """Build a predicate matching each named column against one or more values. ``None`` skips that filter."""
    allowed_values = {
        name: [value] if isinstance(value, str) else value
        for name, value in filters.items()
    }
    return all_of(
        F.col(name).isin(*values)
        for name, values in allowed_values.items()
        if values is not None
    )


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.array_compact(names.cast("array<string>"))


def make_struct(**fields: Any) -> Column:
    """Build a struct from columns and literals. Use ``F.inline(F.array(...))`` to expand several into rows."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def last_per_key(entries: Column, key: str) -> Column:
    """Deduplicate an array of structs, returning the last one per non-null ``key`` in reverse order."""

    def keep_first_per_key(items: Column) -> Column:
        has_unique_keys = F.size(
            F.array_distinct(F.array_compact(items[key]))
        ) == F.size(items)
        deduplicated = F.filter(
            items,
            lambda item, index: F.array_position(items[key], item[key]) == index + 1,
        )
        return F.when(has_unique_keys, items).otherwise(deduplicated)

    # Binding the array to a lambda variable evaluates it once rather than once per element.
    return F.transform(F.array(F.reverse(entries)), keep_first_per_key)[0]
