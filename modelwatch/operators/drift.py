"""Two-sample drift tests between reference data and current data.

Both samples are aggregated to counts per feature and value. The statistics are computed from *paired counts*:
a DataFrame with one row per value and the count columns ``reference`` and ``current``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from modelwatch.config import DriftRules
from modelwatch.functions.columns import holds, map_lookup, make_struct
from modelwatch.functions.distributions import chi_square_tail, kolmogorov_tail
from modelwatch.functions.numbers import settled
from modelwatch.operators.cleaning import columns_of_type, common_columns
from modelwatch.operators.joins import join_lookup
from modelwatch.operators.ordering import (
    add_running_aggregates,
    apply_by_group_size,
    repartition_by_group,
)
from modelwatch.operators.statistics import (
    VALUE_COLUMNS,
    ColumnSummary,
    is_present,
    sketch_two_samples,
    value_counts,
)
from modelwatch.runtime import is_broadcastable, materialize
from modelwatch.schemas import ID_COLUMN, LABEL_COLUMN, TARGET_COLUMN

MIN_P_VALUE = 1e-6
MIN_PSI_SHARE = 1e-4
NON_FEATURE_COLUMNS = (ID_COLUMN, TARGET_COLUMN, LABEL_COLUMN, "prediction")

_VALUES_PER_PAGE = 256
_MOST_PAGES = 2**16

# Pearson's two-sample chi-square statistic. The last term accounts for values found only in the reference,
# so their contingency table cells can be omitted from the input.
_CHI_SQUARE_SQL = """
    sum(try_divide(pow(double(reference) * current_count - double(current) * reference_count, 2),
                   double(reference + current) * reference_count * current_count))
    + try_divide(double(max(reference_count) - sum(reference)) * max(current_count), max(reference_count))
"""


@dataclass(frozen=True)
class ReferenceDistribution:
    """Reference value counts, computed and sorted once for reuse across ``check_groups`` calls."""

    counts: DataFrame
    features: Sequence[str]
    continuous: Sequence[str]
    pages: DataFrame

    @classmethod
    def prepare(
        cls, rows: DataFrame, features: Sequence[str], rules: DriftRules
    ) -> ReferenceDistribution:
        counts = materialize(feature_counts(rows, features))
        continuous = continuous_features(counts, rules)
        return cls(counts, features, continuous, sorted_pages(counts, continuous))

    def check_groups(
        self, current: DataFrame, group_cols: Sequence[str], significance: float
    ) -> DataFrame:
        return check_groups(
            self.counts,
            current,
            group_cols,
            self.features,
            self.continuous,
            significance,
            self.pages,
        )


def shared_features(
    reference: DataFrame,
    current: DataFrame,
    excluded_cols: Sequence[str] = NON_FEATURE_COLUMNS,
) -> list[str]:
    """Return the columns common to both DataFrames, excluding ID, outcome, date and timestamp columns."""
    datetime_cols = columns_of_type(
        reference, (DateType, TimestampType, TimestampNTZType)
    )
    return [
        name
        for name in common_columns(reference, current)
        if name not in (*excluded_cols, *datetime_cols)
    ]


def feature_counts(
    rows: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``value_counts`` for the features, treating each as numeric or text based on its data type."""
    numeric_cols = [
        name for name in columns_of_type(rows, NumericType) if name in features
    ]
    return value_counts(
        rows,
        numeric_cols,
        [name for name in features if name not in numeric_cols],
        group_cols,
    )


def pair(
    reference_counts: DataFrame,
    current_counts: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Combine two ``value_counts`` results with the same grouping into paired counts."""
    keys = [*group_cols, "feature", *VALUE_COLUMNS]
    combined_df = reference_counts.selectExpr(
        *keys, "row_count as reference", "0L as current"
    ).unionByName(
        current_counts.selectExpr(*keys, "0L as reference", "row_count as current")
    )
    return combined_df.groupBy(*keys).agg(
        F.sum("reference").alias("reference"), F.sum("current").alias("current")
    )


def pair_counts_by_split(
    rows: DataFrame,
    is_reference: Column,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute paired counts in a single scan, splitting the rows into two samples on ``is_reference``."""
    counts = feature_counts(
        rows.withColumn("_is_reference", is_reference),
        features,
        [*group_cols, "_is_reference"],
    )
    return counts.groupBy(*group_cols, "feature", *VALUE_COLUMNS).agg(
        F.expr("sum(if(_is_reference, row_count, 0)) as reference"),
        F.expr("sum(if(_is_reference, 0, row_count)) as current"),
    )


def pair_counts_by_period(
    reference_counts: DataFrame, current_counts: DataFrame, periods_df: DataFrame
) -> DataFrame:
    """Compute paired counts for each calendar period in the single-column ``periods_df``.

    The reference counts are replicated per period, which is fine for bins and months. For high-cardinality
    values or groups, see ``check_groups`` and ``wasserstein_per_group``.
    """
    (period_col,) = periods_df.columns
    reference_with_periods = reference_counts.withColumn(
        "_periods", periods_df.agg(F.collect_set(period_col)).scalar()
    )
    return pair(
        reference_with_periods.withColumn(period_col, F.explode("_periods")),
        current_counts,
        [period_col],
    )


def compare_samples(
    paired_counts: DataFrame, keys: Sequence[str], bounded_groups: bool = False
) -> DataFrame:
    """Compute sample sizes, ``ks``, ``chi2`` with its ``degrees`` of freedom, ``wasserstein`` and ``psi`` per key.

    Missing values are counted separately and excluded from the statistics, which are null if either sample
    is empty. Spark prunes any output columns that the caller does not use.
    """
    samples = ("reference", "current")
    counts = paired_counts.withColumn("_present", is_present()).withColumns(
        {sample: F.expr(f"if(_present, {sample}, 0)") for sample in samples}
        | {
            f"{sample}_missing": F.expr(f"if(_present, 0, {sample})")
            for sample in samples
        }
    )
    cumulative_df = add_running_aggregates(
        counts,
        keys,
        VALUE_COLUMNS,
        sum_before={f"{sample}_below": sample for sample in samples},
        max_before={"previous": "number"},
        totals={f"{sample}_count": sample for sample in samples},
        bounded_groups=bounded_groups,
    )
    # Absolute difference between the two empirical CDFs on the interval from the previous value to this one.
    cdf_diff = "abs(try_divide(reference_below, reference_count) - try_divide(current_below, current_count))"
    reference_share, current_share = (
        f"greatest({sample} / {sample}_count, {MIN_PSI_SHARE}D)" for sample in samples
    )
    is_observed = "reference + current > 0"
    return cumulative_df.groupBy(*keys).agg(
        *(F.sum(sample).alias(f"{sample}_count") for sample in samples),
        *(F.sum(f"{sample}_missing").alias(f"{sample}_missing") for sample in samples),
        F.expr("count_if(reference > 0 and number is not null) as reference_numbers"),
        F.expr(f"max({cdf_diff}) as ks"),
        F.expr(f"{_CHI_SQUARE_SQL} as chi2"),
        F.expr(f"count_if({is_observed}) - 1 as degrees"),
        F.expr(f"sum({cdf_diff} * coalesce(number - previous, 0)) as wasserstein"),
        F.expr(
            f"sum(if({is_observed} and reference_count > 0 and current_count > 0, "
            f"({current_share} - {reference_share}) * ln({current_share} / {reference_share}), null)) as psi"
        ),
    )


def with_drift_result(
    statistics: DataFrame, use_ks: Column | bool, significance: float
) -> DataFrame:
    """Add ``method``, ``statistic``, ``p_value`` and ``drifted``. Rows with a null statistic are marked not drifted."""
    use_ks = F.lit(use_ks)
    scaled_ks = "ks * sqrt(try_divide(double(reference_count) * current_count, reference_count + current_count))"
    p_value = F.when(use_ks, kolmogorov_tail(F.expr(scaled_ks))).otherwise(
        chi_square_tail(F.col("chi2"), F.col("degrees"))
    )
    test_cols = {
        "method": F.when(use_ks, "ks").otherwise("chi2"),
        "statistic": F.when(use_ks, F.col("ks")).otherwise(F.col("chi2")),
    }
    return (
        statistics.withColumns(test_cols)
        .withColumn(
            "p_value",
            F.when(F.isnotnull("statistic"), F.greatest(p_value, F.lit(MIN_P_VALUE))),
        )
        .withColumn("drifted", holds(F.col("p_value") < significance))
    )


def _uses_ks_test(rules: DriftRules) -> Column:
    """Return a predicate for features tested as continuous, by name or by distinct count (``reference_numbers``)."""
    if rules.continuous is not None:
        return F.col("feature").isin(*rules.continuous)
    return (
        F.col("reference_numbers")
        > {"auto": rules.max_discrete_values, "ks": 0, "chi2": math.inf}[rules.method]
    )


def continuous_features(
    reference_counts: DataFrame, rules: DriftRules
) -> Sequence[str]:
    """Return the features that use the Kolmogorov-Smirnov test under the given rules."""
    if rules.continuous is not None:
        return rules.continuous
    cardinality_df = reference_counts.groupBy("feature").agg(
        F.count("number").alias("reference_numbers")
    )
    return [
        row.feature for row in cardinality_df.filter(_uses_ks_test(rules)).collect()
    ]


def check_feature_drift(
    reference: DataFrame, current: DataFrame, features: Sequence[str], rules: DriftRules
) -> DataFrame:
    """Test each feature for drift, using Kolmogorov-Smirnov for continuous features and chi-square for the rest."""
    paired_counts = pair(
        feature_counts(reference, features), feature_counts(current, features)
    )
    return with_drift_result(
        compare_samples(paired_counts, ["feature"]),
        _uses_ks_test(rules),
        rules.significance,
    )


def check_groups(
    reference_counts: DataFrame,
    current: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    continuous: Sequence[str],
    significance: float,
    pages: DataFrame | None = None,
) -> DataFrame:
    """Test each group in ``current`` for drift without replicating the reference per group.

    Both statistics only need the values observed in a group, so the cost scales with the sum of the input
    sizes rather than their product. Features with no values in a group produce no row. When reusing a
    reference, pass its precomputed ``sorted_pages`` as ``pages`` to avoid sorting it again.
    """
    discrete = [name for name in features if name not in continuous]
    if continuous and pages is None:
        pages = sorted_pages(reference_counts, continuous)

    def compute_statistics(rows: DataFrame, bounded_groups: bool) -> DataFrame:
        statistics = []
        if continuous:
            counts = feature_counts(rows, continuous, group_cols).filter(is_present())
            statistics.append(_ks_per_group(pages, counts, group_cols, bounded_groups))
        if discrete:
            reference = reference_counts.filter(
                is_present() & F.col("feature").isin(*discrete)
            )
            counts = feature_counts(rows, discrete, group_cols).filter(is_present())
            statistics.append(
                _chi2_per_group(reference, counts, group_cols, bounded_groups)
            )
        return reduce(DataFrame.unionByName, statistics)

    return with_drift_result(
        apply_by_group_size(current, group_cols, compute_statistics),
        F.col("feature").isin(*continuous),
        significance,
    )


def sorted_pages(
    counts: DataFrame, features: Sequence[str], page_values: int = _VALUES_PER_PAGE
) -> DataFrame:
    """Build a paged index of each feature's sorted numeric values, with ``page_values`` values per row.

    Each ``page`` is keyed by its feature and first value. It holds the ascending ``numbers``, the feature's
    ``reference_count``, and ``ranks``: the row count below each value, then the inclusive count for the last value.
    ``page_id`` is sequential within a feature.

    For very large references, the page size grows instead of the page count, keeping the first values to about 0.5 MB.
    """
    numeric_counts = counts.filter(
        F.isnotnull("number") & F.col("feature").isin(*features)
    )
    num_values = numeric_counts.count()
    page_values = max(page_values, math.ceil(num_values / _MOST_PAGES))
    max_pages = math.ceil(num_values / page_values)
    ranked_df = add_running_aggregates(
        numeric_counts,
        ["feature"],
        ["number"],
        sum_before={"place": F.lit(1), "below": "row_count"},
        totals={"reference_count": "row_count"},
    )
    pages = ranked_df.groupBy(
        "feature", "reference_count", F.expr(f"place div {page_values} as position")
    ).agg(
        F.struct("feature", F.min("number").alias("number")).alias("page"),
        F.sort_array(F.collect_list("number")).alias(
            "numbers", metadata={"most_values": page_values}
        ),
        F.array_append(
            F.sort_array(F.collect_list("below")), F.expr("max(below + row_count)")
        ).alias("ranks"),
    )
    first_page_id = map_lookup(
        {name: index * max_pages for index, name in enumerate(features)},
        "feature",
        "bigint",
    )
    page_id = (first_page_id + F.col("position")).alias(
        "page_id", metadata={"most_pages": max_pages}
    )
    return materialize(
        pages.select(page_id, "page", "numbers", "ranks", "reference_count")
    )


def _ks_per_group(
    pages: DataFrame,
    current: DataFrame,
    group_cols: Sequence[str],
    bounded_groups: bool,
) -> DataFrame:
    """Compute the KS statistic per group and feature. The CDF difference peaks at or just below a value in the group."""
    keys = [*group_cols, "feature"]
    values = _with_reference_ranks(
        current.selectExpr(*keys, "number", "row_count as current"), pages
    )
    # The order of equally ranked values does not affect the statistic; only range partitioning needs the value to break ties.
    cumulative_df = add_running_aggregates(
        repartition_by_group(values, keys) if bounded_groups else values,
        keys,
        ["reference_below", "reference_through"] if bounded_groups else ["number"],
        sum_before={"current_below": "current"},
        totals={"current_count": "current"},
        bounded_groups=bounded_groups,
    )
    format_cdf_diff = "abs({} / reference_count - ({}) / current_count)".format
    diff_at_value = format_cdf_diff("reference_through", "current_below + current")
    diff_below_value = format_cdf_diff("reference_below", "current_below")
    return (
        cumulative_df.groupBy(*keys, "reference_count", "current_count")
        .agg(F.expr(f"max(greatest({diff_at_value}, {diff_below_value})) as ks"))
        .selectExpr("*", "double(null) as chi2", "bigint(null) as degrees")
    )


def _with_reference_ranks(values: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the number of reference rows below each value, at or below it, and in total for its feature.

    One binary search over the pages' first values finds the page, and a second finds the offset within it.
    Only the matching pages are joined.
    """
    page_index_df = pages.groupBy("page.feature", "reference_count").agg(
        F.min("page_id").alias("first_id"),
        F.sort_array(F.collect_list("page.number")).alias("firsts"),
    )
    indexed_df = values.join(F.broadcast(page_index_df), "feature", "left")
    page_positions_df = _with_bisect_index(
        indexed_df,
        "_opened",
        "firsts",
        "<= number",
        pages.schema["page_id"].metadata["most_pages"],
    )
    page_id = "if(_opened > 0, first_id + _opened - 1, null) as page_id"
    keyed_df = page_positions_df.selectExpr(*values.columns, "reference_count", page_id)
    pages = pages.select("page_id", "numbers", "ranks")
    if not is_broadcastable(pages):
        keyed_df = materialize(keyed_df)
        pages = join_lookup(
            pages, keyed_df.select("page_id").distinct(), "page_id", "left_semi"
        )
    page_values = pages.schema["numbers"].metadata["most_values"]
    offsets_df = _with_bisect_index(
        join_lookup(keyed_df, pages, "page_id"),
        "_lower",
        "numbers",
        "< number",
        page_values,
    )
    return offsets_df.selectExpr(
        *values.columns,
        "reference_count",
        "coalesce(ranks[_lower], 0) as reference_below",
        "coalesce(ranks[_lower + int(get(numbers, _lower) <=> number)], 0) as reference_through",
    )


def _with_bisect_index(
    rows: DataFrame, name: str, array_col: str, condition: str, max_length: int
) -> DataFrame:
    """Add the number of leading elements in a sorted array that satisfy ``condition``, using binary search.

    Avoids higher-order functions, which Spark would evaluate in interpreted mode on a copy of the array.
    """
    rows = rows.withColumn(name, F.lit(0))
    for power in reversed(range(max_length.bit_length())):
        increment = (
            f"if(get({array_col}, {name} + {2**power - 1}) {condition}, {2**power}, 0)"
        )
        rows = rows.withColumn(name, F.expr(f"{name} + {increment}"))
    return rows


def _chi2_per_group(
    reference: DataFrame,
    current: DataFrame,
    group_cols: Sequence[str],
    bounded_groups: bool,
) -> DataFrame:
    join_key = F.struct("feature", *VALUE_COLUMNS).alias("cell")
    keys = [*group_cols, "feature"]
    contingency_df = join_lookup(
        current.select(*keys, join_key, F.col("row_count").alias("current")),
        reference.select(join_key, F.col("row_count").alias("reference")),
        "cell",
    ).fillna(0, "reference")
    reference_totals = reference.groupBy("feature").agg(
        F.sum("row_count").alias("reference_count"),
        F.count("*").alias("reference_values"),
    )
    contingency_df = contingency_df.join(
        F.broadcast(reference_totals), "feature", "left"
    )
    return (
        add_running_aggregates(
            contingency_df,
            keys,
            ["cell"],
            totals={"current_count": "current"},
            bounded_groups=bounded_groups,
        )
        .groupBy(*keys, "reference_count", "current_count")
        .agg(
            F.expr(f"{_CHI_SQUARE_SQL} as chi2"),
            F.expr("max(reference_values) + count_if(reference = 0) - 1 as degrees"),
        )
        .selectExpr("*", "double(null) as ks")
    )


def wasserstein_per_group(
    reference_counts: DataFrame, current_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``current_count`` and the exact Wasserstein ``distance`` (area between the CDFs) per group and feature.

    The reference CDF is integrated once. A group's CDF is constant between consecutive values, and the
    reference CDF crosses it at most once there, so each interval needs the integral at only three points.
    The cost scales with the sum of the input sizes rather than their product.
    """
    keys = [*group_cols, "feature"]
    knots_df = _build_cdf_knots(reference_counts.filter("number is not null"))
    cdf_integral = "coalesce(knot.area + knot.level * (number - knot.number), 0)"
    points_df = _with_last_knot(
        current_counts.filter("number is not null"),
        knots_df,
        group_cols,
        "number",
        "number",
    ).selectExpr(
        *keys,
        "row_count",
        f"struct(number, coalesce(knot.level, 0) as level, {cdf_integral} as area) as here",
        "coalesce(if(knot.number = number, knot.level_below, knot.level), 0) as level_below",
    )
    intervals_df = materialize(
        add_running_aggregates(
            points_df,
            keys,
            ["here"],
            sum_before={"below": "row_count"},
            max_before={"start": "here"},
            totals={"current_count": "row_count"},
        ).withColumn("level", F.expr("below / current_count"))
    )

    def build_area_sql(start: str, end: str, current_cdf: str = "level") -> str:
        return f"abs({end}.area - {start}.area - {current_cdf} * ({end}.number - {start}.number))"

    has_crossing = holds(F.expr("start.level < level and level < level_below"))
    max_knots_df = F.broadcast(
        knots_df.groupBy("feature").agg(F.max("knot").alias("top"))
    )
    interval_area = f"""case when start is null then here.area
                    when knot is not null then {build_area_sql("start", "knot")} + {build_area_sql("knot", "here")}
                    when start.level = level and level = level_below then 0
                    else {build_area_sql("start", "here")} end"""
    tail_area = f"if(below + row_count = current_count and here.number < top.number, {build_area_sql('here', 'top', '1')}, 0)"
    return (
        _with_last_knot(
            intervals_df.filter(has_crossing),
            knots_df,
            group_cols,
            "level",
            "level_below",
        )
        .unionByName(intervals_df.filter(~has_crossing), allowMissingColumns=True)
        .join(max_knots_df, "feature", "left")
        .groupBy(*keys, "current_count")
        .agg(
            F.expr(
                f"sum({interval_area} + {tail_area}) filter (where top is not null) as distance"
            )
        )
    )


def _build_cdf_knots(counts: DataFrame) -> DataFrame:
    """Build a ``knot`` per feature and value, holding the CDF at and just below the value and its integral so far."""
    cumulative_df = add_running_aggregates(
        counts,
        ["feature"],
        ["number"],
        sum_before={"below": "row_count"},
        max_before={"previous": "number"},
        totals={"size": "row_count"},
    ).withColumn("slab", F.expr("below / size * coalesce(number - previous, 0)"))
    knot = "struct(number, (below + row_count) / size as level, slabs + slab as area, below / size as level_below)"
    integrated_df = add_running_aggregates(
        cumulative_df, ["feature"], ["number"], sum_before={"slabs": "slab"}
    )
    return materialize(integrated_df.selectExpr("feature", f"{knot} as knot"))


def _with_last_knot(
    rows: DataFrame,
    knots_df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    field: str,
) -> DataFrame:
    """As-of join each row to its feature's last ``knot`` whose ``field`` is at most the row's ``column``."""
    combined_df = rows.selectExpr("*", f"{column} as _at").unionByName(
        knots_df.selectExpr("feature", f"knot.{field} as _at", "knot as _own"),
        allowMissingColumns=True,
    )
    filled_df = add_running_aggregates(
        combined_df,
        ["feature"],
        ["_at", F.isnull("_own"), *group_cols],
        max_before={"knot": "_own"},
    )
    return filled_df.filter("_own is null").drop("_at", "_own")


def approximate_ks(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    is_reference: Column,
    max_error: float,
) -> DataFrame:
    """Estimate the KS ``statistic`` from sketches, within ``max_error``, for groups that contain both samples."""
    sketches_df = sketch_two_samples(rows, group_cols, value, is_reference, max_error)
    paired_counts = sketches_df.selectExpr(
        "*", "first as reference", "second as current", "string(null) as text"
    )
    statistics = compare_samples(
        paired_counts, [*group_cols, "first_count", "second_count"], bounded_groups=True
    )
    return statistics.selectExpr(
        *group_cols,
        "first_count as reference_count",
        "second_count as current_count",
        "ks as statistic",
    )


def grade(value: Column, thresholds: Sequence[float], labels: Sequence[str]) -> Column:
    """Map a value to one of three severity labels, using the thresholds as inclusive upper bounds for the first two."""
    low, medium, high = labels
    return (
        F.when(value > thresholds[1], high)
        .when(value > thresholds[0], medium)
        .otherwise(low)
    )


def summarise_dataset_drift(
    results_df: DataFrame,
    group_cols: Sequence[str],
    feature_count: int,
    rules: DriftRules,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate feature test results per group into sorted ``drifted_features``, ``drift_share`` and ``severity``."""
    drifted_features = F.sort_array(
        F.collect_list(F.when(F.col("drifted"), F.col("feature")))
    )
    return (
        results_df.groupBy(*group_cols)
        .agg(drifted_features.alias("drifted_features"), *extra_aggs)
        .withColumn("drift_share", F.size("drifted_features") / feature_count)
        .withColumn(
            "severity",
            grade(F.col("drift_share"), rules.share_limits, ("NONE", "MEDIUM", "HIGH")),
        )
    )


def mean_shifts(
    reference: Mapping[str, ColumnSummary],
    current: DataFrame,
    group_cols: Sequence[str],
    rules: DriftRules,
) -> DataFrame:
    """Compute the absolute mean shift per group and feature, in reference standard deviations.

    ``group_score`` is the group's maximum score if it exceeds the warning threshold, otherwise 0.
    """
    warning_threshold, critical_threshold = rules.mean_shift_limits
    shifts = F.array(
        *(
            make_struct(
                feature=name,
                reference_mean=F.lit(summary.mean).cast("double"),
                current_mean=F.avg(name),
                score=F.abs(F.avg(name) - summary.mean) / (summary.sample_std or None),
            )
            for name, summary in reference.items()
        )
    )
    max_score = F.array_max("shifts.score")
    score = settled("score")
    group_score = F.when(settled(max_score) > warning_threshold, max_score).otherwise(
        0.0
    )
    severity = (
        F.when(score >= critical_threshold, "critical")
        .when(score > warning_threshold, "warning")
        .otherwise("none")
    )
    return (
        current.groupBy(*group_cols)
        .agg(shifts.alias("shifts"))
        .select(*group_cols, F.inline("shifts"), group_score.alias("group_score"))
        .withColumn("severity", severity)
    )
