"""Drift detection jobs: scoring requests against the customer table, and model outputs against their history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import DriftRules
from modelwatch.functions.columns import holds
from modelwatch.functions.times import timestamp_literal, month_of, utc_now
from modelwatch.operators import drift, profiling
from modelwatch.operators.alerts import build_alerts
from modelwatch.operators.cleaning import (
    parse_numeric_columns,
    require_non_empty,
    deduplicate_by_key,
)
from modelwatch.operators.ordering import apply_by_group_size, repartition_by_group
from modelwatch.operators.scaling import assign_quantile_bins
from modelwatch.operators.statistics import quantiles, summarize
from modelwatch.runtime import (
    run_concurrently,
    records_to_dataframe,
    materialize,
    collect_records,
)
from modelwatch.schemas import (
    CONTINUOUS_FEATURES,
    CUSTOMER_COLUMNS,
    FEATURES,
    ID_COLUMN,
    NUMERIC_FEATURES,
)
from modelwatch.sources.inputs import read_customers, read_table
from modelwatch.sources.monitoring_store import DRIFT_REPORTS_SCHEMA, MonitoringStore
from modelwatch.storage.tables import OutputFolder

CURRENT_FROM = datetime(2025, 3, 1)
_TEST_RESULT_COLUMNS = ("statistic", "p_value", "drifted")
_HISTORY_SCHEMA = (
    "history_position int, batch_id bigint, checked_at timestamp_ntz, drifted_features array<string>, "
    "drift_share double, severity string"
)
_SPLIT_CHECK_SCHEMA = (
    "feature string, train_count bigint, test_count bigint, train_mean double, test_mean double, "
    "statistic double, p_value double, drifted boolean"
)


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_numeric_columns(read_customers(spark, data_dir))


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = parse_numeric_columns(read_table(spark, data_dir, "scoring_requests"))
    return requests.withColumn("month_start", month_of("requested_at"))


def monitor_data_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rules: DriftRules = DriftRules(),
    checked_at: datetime | None = None,
) -> DataFrame:
    """Test the requests for feature-level and dataset-level drift against the customer table.

    Writes ``drift_report``, adds its summary to the monitoring store's history and, if enough features
    drifted, raises an alert in the store.
    """
    output_folder = OutputFolder(spark, output)
    reference = require_non_empty(_load_customers(spark, data_dir), "reference rows")
    requests = _load_requests(spark, data_dir)
    features = drift.shared_features(reference, requests)
    test_results = drift.check_feature_drift(
        reference,
        deduplicate_by_key(requests, "request_id", *features),
        features,
        rules,
    )
    report = output_folder.table("drift_report", file_format="json").replace(
        test_results.selectExpr(
            "feature",
            "method",
            *_TEST_RESULT_COLUMNS,
            "reference_count + reference_missing as reference_rows",
            "reference_missing",
            "current_count + current_missing as current_rows",
            "current_missing",
        )
    )
    row_count_aggs = (
        F.max(name).alias(name) for name in ("reference_rows", "current_rows")
    )
    summary = (
        drift.summarise_dataset_drift(report, [], len(features), rules, *row_count_aggs)
        .first()
        .asDict()
    )
    _record_drift(
        {
            **summary,
            "checked_at": checked_at or utc_now(),
            "feature_count": len(features),
        },
        rules,
        output_folder,
    )
    summary_columns = {
        name: F.lit(summary[name]) for name in ("drift_share", "severity")
    }
    return report.select("feature", "method", *_TEST_RESULT_COLUMNS).withColumns(
        summary_columns
    )


def _record_drift(
    summary: dict, rules: DriftRules, output_folder: OutputFolder
) -> None:
    store = MonitoringStore(output_folder)
    summary_df = records_to_dataframe(
        output_folder.spark, [summary], DRIFT_REPORTS_SCHEMA
    )
    alerts = build_alerts(
        summary_df.filter("severity != 'NONE'"),
        alert_type="DATA_DRIFT",
        severity=F.col("severity"),
        source="data_drift_monitor",
        raised_at=F.col("checked_at"),
        title="Request data has drifted",
        message=F.concat(
            F.lit("Drifted features: "), F.array_join("drifted_features", ", ")
        ),
        subject=["checked_at"],
    )
    run_concurrently(
        output_folder.spark,
        lambda: store.add_drift_reports(summary_df, rules.history_length),
        lambda: store.add_alerts(alerts),
    )


def batch_drift_reports(
    customers: DataFrame,
    requests: DataFrame,
    rules: DriftRules,
    precomputed_reference: drift.ReferenceDistribution | None = None,
) -> DataFrame:
    """Build one report per request batch in the drift history schema, timestamped by the batch's latest request.

    Pass ``precomputed_reference`` to reuse the customer reference distribution across calls.
    """
    batch_keys = ["batch_id"]
    batch_aggs = {"checked_at": F.max("requested_at"), "current_rows": F.count("*")}
    parsed_requests = parse_numeric_columns(requests)

    def deduplicate_requests(df: DataFrame, is_small_group: bool) -> DataFrame:
        # Keeping a batch in one partition lets its value counts be aggregated before the next shuffle.
        df = repartition_by_group(df, batch_keys) if is_small_group else df
        return deduplicate_by_key(
            df, "request_id", "batch_id", "requested_at", *FEATURES
        )

    reference, requests, reference_row_count = run_concurrently(
        customers.sparkSession,
        lambda: precomputed_reference
        or drift.ReferenceDistribution.prepare(
            parse_numeric_columns(customers), FEATURES, rules
        ),
        lambda: materialize(
            apply_by_group_size(parsed_requests, batch_keys, deduplicate_requests)
        ),
        customers.count,
    )
    test_results = reference.check_groups(requests, batch_keys, rules.significance)
    batch_stats = requests.groupBy(batch_keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in batch_aggs.items())
    )
    combined = test_results.select(*batch_keys, "feature", "drifted").unionByName(
        batch_stats, allowMissingColumns=True
    )
    reports = drift.summarise_dataset_drift(
        combined,
        batch_keys,
        len(FEATURES),
        rules,
        *(F.max(name).alias(name) for name in batch_aggs),
    )
    return reports.selectExpr(
        "*",
        f"{len(FEATURES)} as feature_count",
        f"{reference_row_count}L as reference_rows",
    )


def read_drift_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    last: int | None = None,
) -> DataFrame:
    """Read all drift reports, or only the ``last`` N, oldest first, from ``output`` (default: ``data_dir``)."""
    store = MonitoringStore(OutputFolder(spark, output or data_dir))
    reports = (
        store.drift_reports.read() if last is None else store.latest_drift_reports(last)
    )
    sorted_reports = collect_records(reports.orderBy("checked_at", "batch_id"))
    numbered_reports = (
        report | {"history_position": position}
        for position, report in enumerate(sorted_reports, 1)
    )
    return records_to_dataframe(spark, numbered_reports, _HISTORY_SCHEMA)


def clear_drift_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clear the drift history and return the deleted entries. Written reports and raised alerts are unaffected."""
    previous_history = read_drift_history(spark, data_dir, output)
    MonitoringStore(OutputFolder(spark, output or data_dir)).clear_drift_reports()
    return previous_history


def read_and_clear_drift_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rules: DriftRules = DriftRules(continuous=CONTINUOUS_FEATURES),
    recent: int = 10,
) -> DataFrame:
    """Rebuild the drift history from all request batches, read it, then reset it to the latest batch.

    Writes ``batch_drift_reports``. Returns three snapshots of the history: all retained reports (``kept``),
    the latest reports (``recent``) and its contents after the reset (``after_clear``).
    """
    output_folder = OutputFolder(spark, output)
    store = MonitoringStore(output_folder)
    customers = read_customers(spark, data_dir)
    requests = read_table(spark, data_dir, "scoring_requests")
    reference = drift.ReferenceDistribution.prepare(
        parse_numeric_columns(customers), FEATURES, rules
    )

    def rebuild_history(batch_requests: DataFrame) -> None:
        reports = materialize(
            batch_drift_reports(customers, batch_requests, rules, reference)
        )
        output_folder.table("batch_drift_reports").upsert(reports, ["batch_id"])
        store.clear_drift_reports()
        store.add_drift_reports(reports, rules.history_length)

    def snapshot_history(label: str, last: int | None = None) -> DataFrame:
        return read_drift_history(
            spark, data_dir, output_folder.path, last=last
        ).select(F.lit(label).alias("reading"), "*")

    rebuild_history(requests)
    before_clear = snapshot_history("kept").union(snapshot_history("recent", recent))
    latest_batch_ids = [
        report.batch_id for report in store.latest_drift_reports(1).collect()
    ]
    rebuild_history(requests.filter(F.col("batch_id").isin(latest_batch_ids)))
    return before_clear.union(snapshot_history("after_clear"))


def check_split_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    is_test: str = f"{ID_COLUMN} % 5 = 0",
    significance: float = DriftRules.significance,
) -> DataFrame:
    """Check numeric features for drift between the train and test splits defined by the SQL predicate ``is_test``.

    Writes ``split_report`` with each split's row count, data types, null counts and summary statistics.
    """
    is_test_row = holds(F.expr(is_test))
    customers = _load_customers(spark, data_dir).withColumn(
        "split", F.when(is_test_row, "test").otherwise("train")
    )
    comparison = drift.compare_samples(
        drift.pair_counts_by_split(customers, ~is_test_row, NUMERIC_FEATURES),
        ["feature"],
    )
    split_feature_pairs = [
        (split, name) for split in ("train", "test") for name in NUMERIC_FEATURES
    ]
    per_split_columns = {
        f"{split}_{name}": F.when(F.col("split") == split, F.col(name))
        for split, name in split_feature_pairs
    }
    test_results, column_profiles, statistics = run_concurrently(
        spark,
        lambda: collect_records(
            drift.with_drift_result(comparison, True, significance).select(
                "feature", *_TEST_RESULT_COLUMNS
            )
        ),
        lambda: collect_records(
            profiling.null_counts(customers, CUSTOMER_COLUMNS, ["split"])
        ),
        lambda: profiling.describe(
            customers.withColumns(per_split_columns), list(per_split_columns)
        ),
    )
    OutputFolder(spark, output).document("split_report").write(
        {"columns": column_profiles, "statistics": statistics}
    )

    results = {name: {"feature": name, "drifted": False} for name in NUMERIC_FEATURES}
    results |= {result["feature"]: result for result in test_results}
    for (split, name), feature_stats in zip(split_feature_pairs, statistics):
        results[name] |= {
            f"{split}_count": feature_stats["value_count"],
            f"{split}_mean": feature_stats["mean"],
        }
    return records_to_dataframe(spark, results.values(), _SPLIT_CHECK_SCHEMA)


def drift_mean_shift(
    spark: SparkSession, data_dir: str, *, rules: DriftRules = DriftRules()
) -> DataFrame:
    """Compute each numeric feature's mean shift per request batch, in standard deviations of the customer data."""
    reference_stats = summarize(_load_customers(spark, data_dir), NUMERIC_FEATURES)
    requests = deduplicate_by_key(
        _load_requests(spark, data_dir), "request_id", "batch_id", *NUMERIC_FEATURES
    )
    return drift.mean_shifts(reference_stats, requests, ["batch_id"], rules).selectExpr(
        "batch_id",
        "feature",
        "reference_mean",
        "current_mean",
        "score",
        "severity",
        "group_score as batch_score",
    )


def _compare_months(
    customers: DataFrame, requests: DataFrame, features: tuple[str, ...]
) -> DataFrame:
    current = deduplicate_by_key(requests, "request_id", "month_start", *features)
    paired_counts = drift.pair_counts_by_period(
        drift.feature_counts(customers, features),
        drift.feature_counts(current, features, ["month_start"]),
        requests.select("month_start"),
    )
    return drift.compare_samples(paired_counts, ["month_start", "feature"])


def drift_psi(
    spark: SparkSession, data_dir: str, *, rules: DriftRules = DriftRules()
) -> DataFrame:
    """Compute each feature's monthly population stability index, binning continuous features by customer deciles."""
    customers = _load_customers(spark, data_dir)
    requests = _load_requests(spark, data_dir)
    deciles = quantiles(customers, CONTINUOUS_FEATURES, 10)
    comparison = _compare_months(
        assign_quantile_bins(customers, deciles),
        assign_quantile_bins(requests, deciles),
        FEATURES,
    )
    numeric_grade, categorical_grade = (
        drift.grade(F.col("psi"), thresholds, ("stable", "drift", "significant"))
        for thresholds in (rules.numeric_psi_limits, rules.categorical_psi_limits)
    )
    grade = F.when(
        F.col("feature").isin(*CONTINUOUS_FEATURES), numeric_grade
    ).otherwise(categorical_grade)
    return comparison.select("month_start", "feature", "psi", grade.alias("grade"))


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continuous feature's monthly Wasserstein distance from the customer data, in its own units."""
    requests = deduplicate_by_key(
        _load_requests(spark, data_dir),
        "request_id",
        "month_start",
        *CONTINUOUS_FEATURES,
    )
    reference_counts, current_counts = run_concurrently(
        spark,
        lambda: materialize(
            drift.feature_counts(_load_customers(spark, data_dir), CONTINUOUS_FEATURES)
        ),
        lambda: materialize(
            drift.feature_counts(requests, CONTINUOUS_FEATURES, ["month_start"])
        ),
    )
    reference_sizes = (
        reference_counts.filter("number is not null")
        .groupBy("feature")
        .agg(F.sum("row_count").alias("reference_count"))
    )
    join_keys = ["month_start", "feature"]
    return (
        current_counts.select(join_keys)
        .distinct()
        .join(F.broadcast(reference_sizes), "feature", "left")
        .join(
            drift.wasserstein_per_group(
                reference_counts, current_counts, ["month_start"]
            ),
            join_keys,
            "left",
        )
        .fillna(0, ["reference_count", "current_count"])
        .select(*join_keys, "reference_count", "current_count", "distance")
    )


def drift_target_and_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    current_from: datetime = CURRENT_FROM,
    significance: float = DriftRules.significance,
) -> DataFrame:
    """Test each model for target drift and prediction drift since ``current_from``."""
    is_reference = (F.col("scored_at") < timestamp_literal(current_from)).alias(
        "earlier"
    )
    prediction_log = read_table(spark, data_dir, "prediction_log")
    predictions = deduplicate_by_key(
        prediction_log, "prediction_id", "model_id", "actual", "predicted", is_reference
    )
    paired_counts = drift.pair_counts_by_split(
        predictions, F.col("earlier"), ["actual", "predicted"], ["model_id"]
    )
    comparison = drift.compare_samples(paired_counts, ["model_id", "feature"])
    return drift.with_drift_result(comparison, False, significance).selectExpr(
        "model_id",
        "feature as column_name",
        "reference_count",
        "current_count",
        *_TEST_RESULT_COLUMNS,
    )


def score_drift_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    current_from: datetime = CURRENT_FROM,
    max_error: float = 0.01,
) -> DataFrame:
    """Screen each model's scores for drift since ``current_from`` with an approximate Kolmogorov-Smirnov statistic."""
    is_reference = (F.col("scored_at") < timestamp_literal(current_from)).alias(
        "earlier"
    )
    prediction_log = read_table(spark, data_dir, "prediction_log").filter(
        "probability between 0 and 1"
    )
    scores = deduplicate_by_key(
        prediction_log, "prediction_id", "model_id", "probability", is_reference
    )
    return drift.approximate_ks(
        scores, ["model_id"], "probability", F.col("earlier"), max_error
    )


def compare_dataset_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customers and requests column by column: row counts, duplicates, missing values and unseen values."""
    return profiling.compare_tables(
        read_customers(spark, data_dir), read_table(spark, data_dir, "scoring_requests")
    )
