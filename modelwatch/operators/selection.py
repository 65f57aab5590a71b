"""Univariate feature selection against a binary (0/1) label. Missing values are skipped."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from modelwatch.config import require_one_of
from modelwatch.functions.columns import total
from modelwatch.functions.numbers import COMPARISON_DECIMALS
from modelwatch.operators.scaling import assign_quantile_bins
from modelwatch.operators.statistics import quantiles, unpivot_columns
from modelwatch.schemas import LABEL_COLUMN

FeatureScores = dict[str, float | None]
SELECTION_METHODS = ("anova", "chi2", "mutual_info")
_FEATURES_PER_SCAN = 7


def _unpivot_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to (label, feature, value) rows. Limiting the features per scan keeps the generated code fast."""
    chunks = (
        features[start : start + _FEATURES_PER_SCAN]
        for start in range(0, len(features), _FEATURES_PER_SCAN)
    )
    return reduce(
        DataFrame.union,
        (unpivot_columns(df, chunk, "double", keep=[LABEL_COLUMN]) for chunk in chunks),
    ).dropna()


def _compute_class_moments(
    df: DataFrame, features: Sequence[str]
) -> dict[str, list[Row]]:
    """Return the count (``size``), sum (``total``), ``variance`` and minimum (``lowest``) per feature and class."""
    moments = (
        _unpivot_features(df, features)
        .groupBy("feature", F.col(LABEL_COLUMN) == 1)
        .agg(
            F.count("*").alias("size"),
            F.sum("value").alias("total"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("lowest"),
        )
        .collect()
    )
    return {name: [row for row in moments if row.feature == name] for name in features}


def compute_anova_scores(df: DataFrame, features: Sequence[str]) -> FeatureScores:
    """Compute one-way ANOVA F statistics; ``None`` if a class is missing or the within-class variance is zero."""

    def f_statistic(class_stats: Sequence[Row]) -> float | None:
        ss_within = sum(stats.size * stats.variance for stats in class_stats)
        if len(class_stats) < 2 or not ss_within:
            return None
        a, b = class_stats
        ss_between = (
            a.size
            * b.size
            / (a.size + b.size)
            * (a.total / a.size - b.total / b.size) ** 2
        )
        return ss_between * (a.size + b.size - 2) / ss_within

    return {
        name: f_statistic(class_stats)
        for name, class_stats in _compute_class_moments(df, features).items()
    }


def compute_chi2_scores(df: DataFrame, features: Sequence[str]) -> FeatureScores:
    """Compute the chi-square of each feature's per-class sums against the class sizes. Raises on negative values."""

    def chi2_statistic(name: str, class_stats: Sequence[Row]) -> float | None:
        if any(stats.lowest < 0 for stats in class_stats):
            raise ValueError(
                f"chi-square needs non-negative features, but {name} has negative values"
            )
        if len(class_stats) < 2 or not any(stats.total for stats in class_stats):
            return None
        mean = sum(stats.total for stats in class_stats) / sum(
            stats.size for stats in class_stats
        )
        return sum(
            (stats.total - mean * stats.size) ** 2 / (mean * stats.size)
            for stats in class_stats
        )

    return {
        name: chi2_statistic(name, class_stats)
        for name, class_stats in _compute_class_moments(df, features).items()
    }


def compute_mutual_information_scores(
    df: DataFrame, features: Sequence[str], continuous: Sequence[str]
) -> FeatureScores:
    """Compute mutual information with the label, in nats. ``continuous`` features are first binned into quartiles."""
    binned = assign_quantile_bins(df, quantiles(df, continuous, 4))
    contingency_table = (
        _unpivot_features(binned, features)
        .groupBy("feature", "value")
        .agg(F.count("*").alias("size"), F.sum(LABEL_COLUMN).alias("positives"))
    )
    log_likelihood = total(
        F.when(count > 0, count * F.log(count / F.col("size"))).otherwise(0.0)
        for count in (F.col("positives"), F.col("size") - F.col("positives"))
    )
    scores: FeatureScores = dict.fromkeys(features)
    per_feature = contingency_table.groupBy("feature").agg(
        F.sum(log_likelihood), F.sum("size"), F.sum("positives")
    )
    for name, conditional_loglik, size, positives in per_feature.collect():
        marginal_loglik = sum(
            count * math.log(count / size)
            for count in (positives, size - positives)
            if count
        )
        scores[name] = max(0.0, (conditional_loglik - marginal_loglik) / size)
    return scores


def score_features(
    df: DataFrame, features: Sequence[str], method: str, continuous: Sequence[str] = ()
) -> FeatureScores:
    require_one_of("selection method", method, SELECTION_METHODS)
    if method == "mutual_info":
        return compute_mutual_information_scores(df, features, continuous)
    return (
        compute_anova_scores(df, features)
        if method == "anova"
        else compute_chi2_scores(df, features)
    )


def rank_features(scores: Mapping[str, float | None]) -> list[str]:
    """Return feature names by descending score, with unscored features last and ties broken by name."""
    return sorted(
        scores,
        key=lambda name: (
            scores[name] is None,
            -round(scores[name] or 0, COMPARISON_DECIMALS),
            name,
        ),
    )
