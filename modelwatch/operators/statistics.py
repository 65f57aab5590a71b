"""Value counts and exact summary statistics for many columns at once."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from modelwatch.functions.columns import collection_literal, quoted, sql_text
from modelwatch.operators.ordering import add_running_aggregates
from modelwatch.runtime import run_concurrently

VALUE_COLUMNS = ("number", "text")


@dataclass(frozen=True)
class ColumnSummary:
    """Summary statistics of a column's non-null values; ``None`` if there are no such values.

    ``std`` is the population standard deviation. ``cuts`` are the cut points of equal-frequency buckets.
    """

    count: int
    missing: int
    mean: float | None
    std: float | None
    minimum: float | None
    maximum: float | None
    cuts: Sequence[float] = ()

    @property
    def sample_std(self) -> float | None:
        return (
            self.std * math.sqrt(self.count / (self.count - 1))
            if self.count > 1
            else None
        )

    @property
    def median(self) -> float | None:
        return self.quantiles(2)[0]

    def quantiles(self, parts: int) -> list[float | None]:
        """Return the ``parts - 1`` inner quantiles; ``parts`` must divide the summary's bucket count."""
        if not self.count:
            return [None] * (parts - 1)
        step, remainder = divmod(len(self.cuts) + 1, parts)
        if remainder:
            raise ValueError(f"the column was not cut into a multiple of {parts} parts")
        return list(self.cuts[step - 1 :: step])


@dataclass(frozen=True)
class CoMoments:
    """Population moments of two columns over the rows where both are non-null."""

    count: int = 0
    covariance: float = 0.0
    means: tuple[float, float] = (0.0, 0.0)
    variances: tuple[float, float] = (0.0, 0.0)

    @property
    def correlation(self) -> float | None:
        """Pearson correlation coefficient; ``None`` if either column is constant."""
        return (
            self.covariance / math.sqrt(math.prod(self.variances))
            if all(self.variances)
            else None
        )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: the ``keep`` columns, the column name as ``feature``, and ``value`` as ``data_type``.

    Aggregating the long format by feature generates one short loop for any number of columns,
    whereas one aggregate per column soon exceeds the JVM's method size limit for compilation.
    """
    stack_args = [
        f"{sql_text(name)}, cast({quoted(name)} as {data_type})"
        for name in dict.fromkeys(columns)
    ]
    return df.selectExpr(
        *keep, f"stack({len(stack_args)}, {', '.join(stack_args)}) as (feature, value)"
    )


def value_counts(
    df: DataFrame,
    numbers: Sequence[str] = (),
    texts: Sequence[str] = (),
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``row_count`` per group, ``feature`` and value, with the value in either ``number`` or ``text``.

    The table is scanned once. Null is counted as a distinct value.
    """
    # The unused value column holds a placeholder while counting, because null keys miss Spark's fast hash map.
    stack_args = [
        f"{index}, double({quoted(name)}), ''" for index, name in enumerate(numbers)
    ]
    stack_args += [
        f"{index}, 0D, string({quoted(name)})"
        for index, name in enumerate(texts, len(numbers))
    ]
    return (
        df.selectExpr(
            *group_cols,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) as (index, number, text)",
        )
        .groupBy(*group_cols, "index", *VALUE_COLUMNS)
        .count()
        .selectExpr(
            *group_cols,
            f"array({', '.join(map(sql_text, (*numbers, *texts)))})[index] as feature",
            f"if(index < {len(numbers)}, number, null) as number",
            f"if(index < {len(numbers)}, null, text) as text",
            "count as row_count",
        )
    )


def is_present() -> Column:
    """Return whether a ``value_counts`` row has a non-null value."""
    return F.expr("number is not null or text is not null")


def quantiles(
    df: DataFrame, columns: Sequence[str], parts: int
) -> dict[str, list[float]]:
    """Compute each column's ``parts - 1`` exact, linearly interpolated quantiles; an empty column gives ``[]``.

    Spark's ``percentile`` gathers all distinct values in one task. Here they are counted and ranked
    across the cluster, and only the values adjacent to each quantile are collected to the driver.
    """
    if not columns or parts < 2:
        return {name: [] for name in columns}
    counts = (
        unpivot_columns(df, columns, "double")
        .dropna()
        .groupBy("feature", "value")
        .count()
    )
    ranked = add_running_aggregates(
        counts,
        ["feature"],
        ["value"],
        sum_before={"below": "count"},
        totals={"size": "count"},
    )
    bucket_sql = f"({{}}) * {parts} div greatest(size - 1, 1)".format
    boundary_rows = defaultdict(list)
    for row in ranked.filter(
        f"{bucket_sql('below - 1')} < {bucket_sql('below + count')}"
    ).collect():
        boundary_rows[row.feature].append(row)
    return {
        name: (
            _interpolate_quantiles(boundary_rows[name], parts)
            if name in boundary_rows
            else []
        )
        for name in columns
    }


def _interpolate_quantiles(boundary_rows: Sequence[Row], parts: int) -> list[float]:
    def value_at(rank: int) -> float:
        return next(
            row.value
            for row in boundary_rows
            if row.below <= rank < row.below + row["count"]
        )

    cut_points = []
    for bucket in range(1, parts):
        rank, remainder = divmod(bucket * (boundary_rows[0].size - 1), parts)
        low = value_at(rank)
        cut_points.append(
            low + (value_at(rank + 1) - low) * (remainder / parts) if remainder else low
        )
    return cut_points


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    return {
        name: cut_points[0] if cut_points else None
        for name, cut_points in quantiles(df, columns, 2).items()
    }


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    parts: int = 1,
    quantile_cols: Sequence[str] | None = None,
) -> dict[str, ColumnSummary]:
    """Compute the counts, mean, standard deviation, minimum and maximum of numeric columns.

    ``quantile_cols`` (all columns by default) also get cut points for ``parts`` buckets; 4 gives quartiles.
    """
    if not columns:
        return {}
    quantile_cols = columns if quantile_cols is None else quantile_cols
    stats_df = (
        unpivot_columns(df, columns, "double")
        .groupBy("feature")
        .agg(
            F.count("*"),
            *(
                agg_fn("value")
                for agg_fn in (F.count, F.avg, F.stddev_pop, F.min, F.max)
            ),
        )
    )
    stats_rows, cut_points = run_concurrently(
        df.sparkSession, stats_df.collect, lambda: quantiles(df, quantile_cols, parts)
    )
    summaries = dict.fromkeys(columns, ColumnSummary(0, 0, None, None, None, None))
    for name, row_count, count, mean, std, low, high in stats_rows:
        if count and low == high:
            mean, std = low, 0.0
        summaries[name] = ColumnSummary(
            count,
            row_count - count,
            mean,
            std,
            low,
            high,
            tuple(cut_points.get(name, ())),
        )
    return summaries


def compute_co_moments(
    df: DataFrame, columns: Sequence[str]
) -> dict[tuple[str, str], CoMoments]:
    """Compute the joint moments of every ordered column pair in one scan, dropping missing values pairwise."""
    pairs = [
        {"a": a, "b": b}
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    ]
    stats_df = (
        df.select(
            F.array(*(F.col(quoted(name)).cast("double") for name in columns)).alias(
                "values"
            )
        )
        .select(
            "values", F.inline(collection_literal(pairs, "array<struct<a int, b int>>"))
        )
        .selectExpr("a", "b", "values[a] as x", "values[b] as y")
        .dropna()
        .groupBy("a", "b")
        .agg(
            F.count("*"),
            F.covar_pop("x", "y"),
            F.avg("x"),
            F.avg("y"),
            F.var_pop("x"),
            F.var_pop("y"),
        )
    )
    moments = dict.fromkeys(product(columns, repeat=2), CoMoments())
    for (
        a,
        b,
        count,
        covariance,
        mean_a,
        mean_b,
        variance_a,
        variance_b,
    ) in stats_df.collect():
        moments[columns[a], columns[b]] = CoMoments(
            count, covariance, (mean_a, mean_b), (variance_a, variance_b)
        )
        moments[columns[b], columns[a]] = CoMoments(
            count, covariance, (mean_b, mean_a), (variance_b, variance_a)
        )
    return moments


def sketch_two_samples(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    is_first_sample: Column,
    max_error: float,
) -> DataFrame:
    """Build fixed-size approximations of the two samples for each group that has both.

    Each sample is replaced by evenly spaced quantiles from a mergeable sketch, regardless of skew.
    The combined error of the two empirical CDFs is less than ``max_error``. Per group and ``number``,
    ``first`` and ``second`` count the quantiles at that value; ``*_count`` are the original sample sizes.
    """
    num_points = math.ceil(2 / max_error)
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_points!r}D' for i in range(num_points))})"
    )
    samples = {
        "first": F.when(is_first_sample, F.col(value_col)),
        "second": F.when(~is_first_sample, F.col(value_col)),
    }
    sketches = df.groupBy(*group_cols).agg(
        *(F.count(sample).alias(f"{name}_count") for name, sample in samples.items()),
        F.concat(
            *(
                F.percentile_approx(sample, probabilities, 4 * num_points)
                for sample in samples.values()
            )
        ).alias("points"),
    )
    keys = [*group_cols, "first_count", "second_count"]
    return (
        sketches.select(*keys, F.posexplode("points").alias("point", "number"))
        .groupBy(*keys, "number")
        .agg(
            F.expr(f"count_if(point < {num_points}) as first"),
            F.expr(f"count_if(point >= {num_points}) as second"),
        )
    )
