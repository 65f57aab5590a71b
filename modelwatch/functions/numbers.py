"""Numeric parsing and comparison. Invalid and non-finite values become null, the only missing-value marker."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelwatch.functions.columns import as_column

# Stricter than Spark's casts, which also accept strings such as "12d", "0x1p3" or tab-padded values.
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

COMPARISON_DECIMALS = 9


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string as a finite double, or return null. Leading and trailing spaces are ignored."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def is_integer_text(text: Column | str) -> Column:
    """Check whether the string is an optionally signed integer. Leading and trailing spaces are ignored."""
    return as_column(text).rlike(_INTEGER_PATTERN)


def parse_integer(text: Column | str) -> Column:
    """Parse a string as a 32-bit integer, or return null."""
    return F.when(is_integer_text(text), as_column(text).try_cast("int"))


def as_probability(value: Column | str) -> Column:
    """Return the value if it is in [0, 1], otherwise null."""
    value = as_column(value)
    return F.when(value.between(0, 1), value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or 0 if the denominator is zero or either input is null."""
    return ratio_or_zero(as_column(numerator) * 100.0, denominator)


def settled(value: Column | str) -> Column:
    """Round a computed value so that floating-point summation order cannot affect threshold comparisons."""
    return F.round(value, COMPARISON_DECIMALS)


def logistic(score: Column | str) -> Column:
    return 1.0 / (1.0 + F.exp(-as_column(score)))
