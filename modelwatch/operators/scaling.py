"""Imputation, scaling and binning of numeric columns using previously fitted statistics.

No statistics are computed from the data being transformed, so each row's result is independent of other rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.config import BinRule, require_one_of
from modelwatch.functions.columns import total
from modelwatch.functions.features import bin_index, scaled
from modelwatch.operators.statistics import ColumnSummary

SCALING_METHODS = ("standard", "minmax", "robust")


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, float | None], default: float | None = None
) -> DataFrame:
    """Cast each given column to double and replace nulls with its fill value, or ``default`` if that is ``None``."""
    return df.withColumns(
        {
            name: F.coalesce(
                F.col(name).cast("double"), F.lit(default if value is None else value)
            )
            for name, value in fill_values.items()
        }
    )


def scale(column: str, summary: ColumnSummary, method: str = "standard") -> Column:
    """Apply standard (mean, population standard deviation), min-max or robust (median, IQR) scaling."""
    require_one_of("scaling method", method, SCALING_METHODS)
    if method == "standard" or not summary.count:
        return scaled(column, summary.mean, summary.std)
    if method == "minmax":
        return scaled(column, summary.minimum, summary.maximum - summary.minimum)
    q1, median, q3 = summary.quantiles(4)
    return scaled(column, median, q3 - q1)


def get_required_quantile_buckets(rules: Sequence[BinRule]) -> int:
    """Return the smallest bucket count that yields the quartiles and the quantiles needed by every rule."""
    return math.lcm(4, *(rule.count for rule in rules if rule.strategy == "quantile"))


def compute_bin_edges(rule: BinRule, summary: ColumnSummary) -> list[float]:
    """Return the rule's bin edges in ascending order. Fitted edges are deduplicated."""
    if rule.strategy == "custom":
        return list(rule.edges)
    if not summary.count:
        return []
    low, high = summary.minimum, summary.maximum
    if rule.strategy == "quantile":
        inner_edges = summary.quantiles(rule.count)
    else:
        inner_edges = [
            low + (high - low) * step / rule.count for step in range(1, rule.count)
        ]
    return sorted({low, *inner_edges, high})


def assign_bin(rule: BinRule, summary: ColumnSummary) -> Column:
    return bin_index(rule.column, compute_bin_edges(rule, summary))


def assign_quantile_bins(
    df: DataFrame, cut_points: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Replace each value with its bin index, the number of cut points strictly below it. Outer bins are unbounded."""
    return df.withColumns(
        {
            name: total((F.col(name) > edge).cast("int") for edge in edges)
            for name, edges in cut_points.items()
            if edges
        }
    )
