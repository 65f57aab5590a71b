"""Data quality checks for a whole table or for each of its batches."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from modelwatch.config import ValidationRules
from modelwatch.functions.columns import any_of, flag, matching_names, quoted, total
from modelwatch.functions.numbers import parse_number, percent
from modelwatch.functions.times import epoch_micros, timestamp_literal
from modelwatch.operators.cleaning import (
    columns_of_type,
    nan_to_null,
    parse_numeric_columns,
    deduplicate_by_key,
    encode_yes_no,
)
from modelwatch.operators.profiling import duplicate_rows
from modelwatch.operators.statistics import quantiles, value_counts
from modelwatch.runtime import run_concurrently
from modelwatch.schemas import ID_COLUMN

FINDING_SCHEMA = "rule string, column_name string, measure double, severity string"
WHOLE_TABLE = "*"


@dataclass(frozen=True)
class Finding:
    """The result of one rule on one column. Only ``error`` severity fails validation."""

    rule: str
    column_name: str
    measure: float
    severity: str


def validate(df: DataFrame, rules: ValidationRules) -> list[Finding]:
    """Return every rule's finding, followed by the overall ``verdict``. Schema errors fail fast, before any scan."""
    findings = list(check_schema(df, rules))
    if not any(finding.severity == "error" for finding in findings):
        findings += _check_content(df, rules)
    error_count = sum(finding.severity == "error" for finding in findings)
    return [*findings, _build_finding("verdict", WHOLE_TABLE, error_count, error=0)]


def check_schema(df: DataFrame, rules: ValidationRules) -> Iterator[Finding]:
    """Yield errors for missing columns and numeric columns of an unparseable type, and warnings for extra columns."""
    expected_cols = dict.fromkeys(
        [*rules.expected_columns, *rules.required, *rules.ranges, rules.target]
    )
    parseable_cols = columns_of_type(df, (NumericType, StringType))
    for name in expected_cols:
        if name not in df.columns:
            yield Finding("missing_column", name, 1.0, "error")
        elif name in (*rules.numbers, *rules.ranges) and name not in parseable_cols:
            yield Finding("column_type", name, 1.0, "error")
    for name in df.columns:
        if name not in expected_cols:
            yield Finding("unexpected_column", name, 1.0, "warning")


def _check_content(raw_df: DataFrame, rules: ValidationRules) -> Iterator[Finding]:
    df = parse_numeric_columns(raw_df, [*rules.numbers, *rules.ranges])
    string_cols = [
        name for name in columns_of_type(df, StringType) if name != ID_COLUMN
    ]
    counts, cardinalities, ((duplicate_count,),) = run_concurrently(
        df.sparkSession,
        lambda: _count_violations(df, rules),
        lambda: (
            dict(
                value_counts(df, texts=string_cols).groupBy("feature").count().collect()
            )
            if string_cols
            else {}
        ),
        duplicate_rows(raw_df).collect,
    )
    row_count = counts["rows", WHOLE_TABLE]
    for name in rules.required:
        yield _build_finding("required", name, counts["missing", name], error=0)
    for name in df.columns:
        yield _build_finding(
            "missing",
            name,
            _safe_divide(100 * counts["missing", name], row_count),
            warning=rules.max_missing_percent,
        )
    yield _build_finding("duplicates", WHOLE_TABLE, duplicate_count, warning=0)
    for name in rules.ranges:
        out_of_range_pct = _safe_divide(100 * counts["range", name], row_count)
        yield _build_finding(
            "range",
            name,
            out_of_range_pct,
            error=rules.max_out_of_range_percent,
            warning=0,
        )
    for name in string_cols:
        limit = rules.max_categories_of.get(name, rules.max_categories)
        yield _build_finding(
            "cardinality", name, cardinalities.get(name, 0), warning=limit
        )
    positive_rate = _safe_divide(
        counts["positive", rules.target], row_count - counts["missing", rules.target]
    )
    severities = (
        severity
        for severity, (low, high) in _get_imbalance_thresholds(rules).items()
        if not low <= positive_rate <= high
    )
    yield Finding("imbalance", rules.target, positive_rate, next(severities, "ok"))
    for name in rules.ranges:
        outlier_pct = _safe_divide(
            100 * counts["outliers", name], row_count - counts["missing", name]
        )
        yield _build_finding(
            "outliers", name, outlier_pct, warning=rules.max_outlier_percent
        )


def _count_violations(
    df: DataFrame, rules: ValidationRules
) -> dict[tuple[str, str], int]:
    """Count the rows matching each (rule, column) condition in one scan, after a separate scan for the quartiles."""
    conditions = {
        ("rows", WHOLE_TABLE): F.lit(True),
        ("positive", rules.target): encode_yes_no(df, rules.target) == 1,
    }
    conditions |= {("missing", name): F.isnull(quoted(name)) for name in df.columns}
    for name, quartiles in quantiles(df, list(rules.ranges), 4).items():
        q1, _, q3 = quartiles or (0.0, 0.0, 0.0)
        margin = rules.outlier_fence * (q3 - q1)
        conditions["range", name] = ~F.col(name).between(*rules.ranges[name])
        conditions["outliers", name] = ~F.col(name).between(q1 - margin, q3 + margin)
    return dict(zip(conditions, df.agg(*map(F.count_if, conditions.values())).first()))


def _safe_divide(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0


def _build_finding(
    rule: str, column: str, measure: float, **thresholds: float
) -> Finding:
    """Build a finding with the first severity whose threshold the measure exceeds, or ``ok``."""
    severities = (
        severity for severity, threshold in thresholds.items() if measure > threshold
    )
    return Finding(rule, column, float(measure), next(severities, "ok"))


def _get_imbalance_thresholds(rules: ValidationRules) -> Mapping[str, Sequence[float]]:
    return {"severe": rules.tolerable_rates, "warning": rules.balanced_rates}


def imbalance(positive_rate: Column, rules: ValidationRules) -> Column:
    """Return the class imbalance severity (``severe``, ``warning`` or ``ok``) for a positive label rate."""
    severities = (
        F.when(~positive_rate.between(*bounds), severity)
        for severity, bounds in _get_imbalance_thresholds(rules).items()
    )
    return F.coalesce(*severities, F.lit("ok"))


def format_report(findings: Sequence[Finding]) -> str:
    """Format the findings of ``validate`` as a text report: status, errors, warnings, then all metrics."""
    *checks, verdict = findings
    sections = {
        "Errors": [finding for finding in checks if finding.severity == "error"],
        "Warnings": [
            finding for finding in checks if finding.severity in ("warning", "severe")
        ],
        "Metrics": checks,
    }
    lines = [f"Status: {'FAILED' if verdict.measure else 'PASSED'}"]
    for title, entries in sections.items():
        lines += ["", f"{title}:"]
        lines += [
            f"  {f.rule} {f.column_name}: {f.measure:.12g} ({f.severity})"
            for f in entries
        ] or ["  none"]
    return "\n".join(lines) + "\n"


def batch_verdicts(
    df: DataFrame,
    batch_col: str,
    key_col: str,
    features: Sequence[str],
    rules: ValidationRules,
) -> DataFrame:
    """Return each batch's ``verdict`` and the columns that violate the range and missing-value rules.

    Rows with the same ``key_col`` value are assumed to be duplicates and are counted once.
    """
    violations = {
        f"outside_{name}": ~F.col(name).between(*bounds)
        for name, bounds in rules.ranges.items()
    }
    violations |= {f"missing_{name}": F.isnull(name) for name in features}
    counts = (
        deduplicate_by_key(
            parse_numeric_columns(df, rules.numbers).withColumns(violations),
            key_col,
            batch_col,
            *violations,
        )
        .groupBy(batch_col)
        .agg(
            F.count("*").alias("row_count"),
            *(F.expr(f"count_if({name}) as {name}") for name in violations),
        )
    )
    out_of_range_pcts = {
        name: percent(f"outside_{name}", "row_count") for name in sorted(rules.ranges)
    }
    range_errors = matching_names(
        {
            name: pct > rules.max_out_of_range_percent
            for name, pct in out_of_range_pcts.items()
        }
    )
    out_of_range_cols = matching_names(
        {name: pct > 0 for name, pct in out_of_range_pcts.items()}
    )
    sparse_conditions = {
        name: F.expr(f"100D * missing_{name} / row_count > {rules.max_missing_percent}")
        for name in sorted(features)
    }
    batch_summary = counts.select(
        batch_col,
        "row_count",
        range_errors.alias("range_errors"),
        F.array_except(out_of_range_cols, range_errors).alias("range_warnings"),
        matching_names(sparse_conditions).alias("sparse_columns"),
    )
    has_warnings = F.size("range_warnings") + F.size("sparse_columns") > 0
    verdict = (
        F.when(F.size("range_errors") > 0, "error")
        .when(has_warnings, "warning")
        .otherwise("ok")
    )
    return batch_summary.withColumn("verdict", verdict)


def run_standard_checks(
    df: DataFrame,
    batch_col: str,
    key_col: str,
    features: Sequence[str],
    numeric_cols: Sequence[str],
    max_violations: int = 0,
) -> DataFrame:
    """Run five checks per batch, each of which passes if its count is at most ``max_violations``.

    The checks count columns with missing values, rows with missing values, constant columns, duplicate keys,
    and rows with an unparseable string in a numeric column.
    """
    df = nan_to_null(df)
    numeric_string_cols = [
        name for name in columns_of_type(df, StringType) if name in numeric_cols
    ]
    has_parse_error = any_of(
        (F.trim(name) != "") & parse_number(name).isNull()
        for name in numeric_string_cols
    )
    quoted_cols = list(map(quoted, features))
    check_exprs = {
        "columns_with_missing": F.expr(
            " + ".join(f"int(count({name}) < count(*))" for name in quoted_cols)
        ),
        "rows_with_missing": F.expr(f"count(*) - count({', '.join(quoted_cols)})"),
        "constant_columns": F.expr(
            " + ".join(f"int(min({name}) <=> max({name}))" for name in quoted_cols)
        ),
        "column_types": F.count_if(has_parse_error),
    }
    violation_counts = df.groupBy(batch_col).agg(
        *(count.cast("bigint").alias(check) for check, count in check_exprs.items())
    )
    # Count duplicates separately, so the shuffle by key carries two columns rather than every aggregate above.
    duplicate_counts = df.groupBy(batch_col).agg(
        (F.count("*") - F.count_distinct(key_col)).alias("duplicated_rows")
    )
    check_names = [*check_exprs, "duplicated_rows"]
    return (
        violation_counts.join(duplicate_counts, batch_col)
        .withColumn(
            "tests_passed",
            total(flag(F.col(check) <= max_violations) for check in check_names),
        )
        .unpivot([batch_col, "tests_passed"], check_names, "test_name", "observed")
        .select(
            batch_col,
            "test_name",
            "observed",
            (F.col("observed") <= max_violations).alias("passed"),
            "tests_passed",
        )
    )


def check_freshness(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    as_of: datetime,
    max_age_hours: float,
) -> DataFrame:
    """Return each group's latest timestamp at or before ``as_of``, its age in hours, and whether it is stale."""
    age_hours = (
        epoch_micros(timestamp_literal(as_of)) - epoch_micros("last_seen")
    ) / 3.6e9
    return (
        df.filter(F.col(time_col) <= timestamp_literal(as_of))
        .groupBy(*group_cols)
        .agg(F.max(time_col).alias("last_seen"))
        .withColumns({"age_hours": age_hours, "stale": age_hours > max_age_hours})
    )
