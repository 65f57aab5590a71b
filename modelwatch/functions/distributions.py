"""Tail probabilities (p-values) of test statistics as native expressions, accurate to about 1e-12."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_STIRLING_SHIFT = 12


def kolmogorov_tail(x: Column) -> Column:
    """Compute P(K > x) for the limiting Kolmogorov distribution: 2 * sum of (-1)^(k-1) * exp(-2 k^2 x^2).

    For x < 0.2 the result is 1 to twelve decimal places; otherwise 25 terms give the same precision.
    """
    alternating_sum = F.aggregate(
        F.sequence(F.lit(25), F.lit(1)),
        F.lit(0.0),
        lambda acc, k: F.exp(-2.0 * F.pow(k * x, 2)) - acc,
    )
    return F.when(x < 0.2, 1.0).otherwise(2.0 * alternating_sum)


def chi_square_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Compute P(X > statistic) for the chi-square distribution using the lower incomplete gamma series.

    The tail is treated as 0 beyond ten standard deviations above the mean, which bounds the number of terms.
    """
    a, x = degrees_of_freedom / 2.0, statistic / 2.0
    max_deviation = 10.0 * F.sqrt(a) + 40.0
    series = F.aggregate(
        F.sequence((3.0 * max_deviation).cast("int"), F.lit(1)),
        F.lit(1.0),
        lambda acc, k: 1.0 + acc * x / (a + k),
    )
    cdf = F.exp(a * F.log(x) - x - _log_gamma(a + 1.0)) * series
    return (
        F.when(statistic.isNull(), F.lit(None))
        .when((a <= 0) | (x <= 0), 1.0)
        .when(x > a + max_deviation, 0.0)
        .otherwise(F.greatest(1.0 - cdf, F.lit(0.0)))
    )


def _log_gamma(z: Column) -> Column:
    """Approximate log-gamma with Stirling's series.

    The argument is shifted up for faster convergence, and the gamma recurrence corrects for the shift.
    """
    shifted = z + _STIRLING_SHIFT
    inv_square = F.pow(shifted, -2)
    correction = (
        1 / 12 - inv_square * (1 / 360 - inv_square * (1 / 1260 - inv_square / 1680))
    ) / shifted
    product = F.aggregate(
        F.sequence(F.lit(0), F.lit(_STIRLING_SHIFT - 1)),
        F.lit(1.0),
        lambda acc, k: acc * (z + k),
    )
    return (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + 0.5 * math.log(2 * math.pi)
        + correction
        - F.log(product)
    )
