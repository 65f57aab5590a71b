"""Feature engineering expressions: derived customer features, scaling, binning and interaction terms."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelwatch.config import require_one_of
from modelwatch.functions.columns import as_column, flag, total

PREMIUM_SERVICES = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
)
STREAMING_SERVICES = ("streaming_tv", "streaming_movies")
SERVICES = (
    "phone_service",
    "multiple_lines",
    "internet_service",
    *PREMIUM_SERVICES,
    *STREAMING_SERVICES,
)

# Standard bin edges for tenure (in months) and monthly charges.
TENURE_EDGES = (0, 12, 24, 48, 72, 100)
CHARGE_EDGES = (0, 35, 65, 95, 200)


def _service_count_sql(services: Sequence[str]) -> str:
    subscribed_values = {"internet_service": "'DSL', 'Fiber optic'"}
    return " + ".join(
        f"if({name} in ({subscribed_values.get(name, repr('Yes'))}), 1, 0)"
        for name in services
    )


RATIOS = {
    "clv": "tenure * monthly_charges",
    "avg_monthly_charges": "try_divide(total_charges, tenure + 1D)",
    "charge_per_tenure": "try_divide(monthly_charges, tenure + 1D)",
    "charges_ratio": "try_divide(total_charges, tenure * monthly_charges + 1)",
    "tenure_charge_ratio": "try_divide(tenure, monthly_charges + 1)",
}
COUNTS_AND_FLAGS = {
    "service_count": _service_count_sql(SERVICES),
    "premium_count": _service_count_sql(PREMIUM_SERVICES),
    "streaming_count": _service_count_sql(STREAMING_SERVICES),
    "has_premium": f"int({_service_count_sql(PREMIUM_SERVICES)} > 0)",
    "has_streaming": f"int({_service_count_sql(STREAMING_SERVICES)} > 0)",
    "is_long_term": "if(contract in ('One year', 'Two year'), 1, 0)",
}
SENIOR_HIGH_CHARGES = "senior_high_charges"
DERIVED_FEATURES = (*RATIOS, *COUNTS_AND_FLAGS, SENIOR_HIGH_CHARGES)


def derived(
    names: Sequence[str], median_charge: float | None = None
) -> dict[str, Column]:
    """Build the named derived features. Expects parsed numeric columns and unencoded categorical columns.

    Ratios are null if an operand is null or the divisor is zero; counts and flags are never null. Only
    ``senior_high_charges`` needs a fitted value, the median monthly charge.
    """
    columns = {}
    for name in names:
        require_one_of("derived feature", name, DERIVED_FEATURES)
        if name == SENIOR_HIGH_CHARGES:
            columns[name] = flag(
                (F.col("senior_citizen") == 1)
                & (F.col("monthly_charges") > median_charge)
            )
        else:
            columns[name] = F.expr((RATIOS | COUNTS_AND_FLAGS)[name])
    return columns


def scaled(value: Column | str, center: float | None, scale: float | None) -> Column:
    """Compute ``(value - center) / scale``. A scale of 0 is treated as 1, so a constant column becomes 0."""
    return (as_column(value) - F.lit(center).cast("double")) / (scale or 1.0)


def bin_index(
    value: Column | str, edges: Sequence[float], *, include_lowest: bool = True
) -> Column:
    """Return the zero-based index of the value's right-closed bin, or null if it is missing or out of range."""
    if not edges:
        return F.lit(None).cast("int")
    value = as_column(value)
    meets_lower_bound = value >= edges[0] if include_lowest else value > edges[0]
    index = total([F.lit(0), *((value > edge).cast("int") for edge in edges[1:-1])])
    return F.when(meets_lower_bound & (value <= edges[-1]), index)


def polynomial_features(
    columns: Sequence[str], degree: int = 2, with_powers: bool = False
) -> dict[str, Column]:
    """Build all interaction terms of degree 2 through ``degree``, named like ``a_x_b``."""
    combinations_fn = combinations_with_replacement if with_powers else combinations
    return {
        "_x_".join(factors): math.prod(map(F.col, factors), start=F.lit(1.0))
        for term_degree in range(2, degree + 1)
        for factors in combinations_fn(columns, term_degree)
    }
