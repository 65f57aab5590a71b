"""Data preparation jobs for training and scoring: encoding, imputation, row indexing and splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import SEED
from modelwatch.functions.columns import flag, total
from modelwatch.functions.features import (
    CHARGE_EDGES,
    SERVICES,
    TENURE_EDGES,
    bin_index,
    derived,
)
from modelwatch.operators.cleaning import (
    select_labelled_rows,
    parse_numeric_columns,
    deduplicate_by_key,
    encode_yes_no,
)
from modelwatch.operators.encoding import UNKNOWN_CODE, CategoryCodes
from modelwatch.operators.ordering import add_row_index
from modelwatch.operators.profiling import null_counts
from modelwatch.operators.scaling import fill_missing
from modelwatch.operators.splitting import assign_folds, split_rows
from modelwatch.operators.statistics import compute_medians
from modelwatch.runtime import run_concurrently, collect_records
from modelwatch.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    ID_COLUMN,
    LABEL_COLUMN,
    NUMERIC_FEATURES,
    TARGET_COLUMN,
)
from modelwatch.sources.inputs import read_customers, read_table
from modelwatch.storage.tables import OutputFolder


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.1,
    seed: int = SEED,
    file_format: str = "parquet",
) -> DataFrame:
    """Clean and encode labelled customers, add derived features, and create splits stratified by churn label.

    Writes ``splits`` (partitioned by split), the category encodings in ``split_codes``, a ``feature_manifest``
    with the label mapping, and a ``preparation_report``. A rerun replaces them.
    """
    output_folder = OutputFolder(spark, output)
    splits_table = output_folder.table(
        "splits", partition_by="split", file_format=file_format
    )
    customers = parse_numeric_columns(read_customers(spark, data_dir))
    derived_features = {
        **derived(["clv", "avg_monthly_charges"]),
        "service_count": total(map(F.col, SERVICES)),
        "tenure_group": bin_index("tenure", TENURE_EDGES, include_lowest=False),
        "charge_group": bin_index(
            "monthly_charges", CHARGE_EDGES, include_lowest=False
        ),
    }
    cleaned_df = select_labelled_rows(customers).fillna(0.0, "total_charges")
    holdout_fractions = {"test": test_fraction, "validation": validation_fraction}
    split_df = split_rows(
        cleaned_df, holdout_fractions, LABEL_COLUMN, seed=seed, drop_copies=True
    )
    encoder = CategoryCodes.fit(
        split_df, CATEGORICAL_FEATURES, null_as_category=CATEGORICAL_FEATURES
    )
    enriched_df = (
        encoder.encode(split_df)
        .withColumns(derived_features)
        .fillna(UNKNOWN_CODE, ["tenure_group", "charge_group"])
    )
    prepared_df = splits_table.replace(
        enriched_df.select(
            ID_COLUMN, *FEATURES, *derived_features, LABEL_COLUMN, "split"
        )
    )
    manifest, report, _ = run_concurrently(
        spark,
        lambda: collect_records(
            null_counts(prepared_df, [*FEATURES, *derived_features])
        ),
        lambda: _build_preparation_report(customers, prepared_df),
        lambda: encoder.save(output_folder.table("split_codes")),
    )
    output_folder.document("feature_manifest").write(
        {"features": manifest, "id": ID_COLUMN, "label": {"No": 0, "Yes": 1}}
    )
    output_folder.document("preparation_report").write(report)
    return prepared_df


def _build_preparation_report(customers: DataFrame, prepared_df: DataFrame) -> dict:
    has_label = encode_yes_no(customers).isNotNull()
    input_count, labelled_count, imputed_count = customers.agg(
        F.count("*"),
        F.count_if(has_label),
        F.count_if(has_label & F.isnull("total_charges")),
    ).first()
    split_stats = collect_records(
        prepared_df.groupBy("split").agg(
            F.count("*").alias("rows"), F.avg(LABEL_COLUMN).alias("churn_rate")
        )
    )
    return {
        "rows_read": input_count,
        "dropped_without_label": input_count - labelled_count,
        "dropped_as_duplicates": labelled_count
        - sum(split["rows"] for split in split_stats),
        "total_charges_filled": imputed_count,
        "splits": split_stats,
    }


def fit_category_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit integer encodings for the categorical features and target, and write them to ``category_codes``."""
    encoder = CategoryCodes.fit(
        read_customers(spark, data_dir),
        (*CATEGORICAL_FEATURES, TARGET_COLUMN),
        CATEGORICAL_FEATURES,
    )
    encoder.save(OutputFolder(spark, output).table("category_codes"))
    return encoder.dictionary


def encode_new_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode categorical request features with an encoder fitted on the customer data.

    Null and unseen categories are encoded as -1. Writes the encodings to ``request_codes``.
    """
    codes_table = OutputFolder(spark, output).table("request_codes")
    CategoryCodes.fit(read_customers(spark, data_dir), CATEGORICAL_FEATURES).save(
        codes_table
    )
    requests = read_table(spark, data_dir, "scoring_requests").select(
        "request_id", *CATEGORICAL_FEATURES
    )
    encoded_requests = CategoryCodes.load(codes_table).encode(
        requests, unseen_count="unseen_count"
    )
    return deduplicate_by_key(
        encoded_requests, "request_id", *CATEGORICAL_FEATURES, "unseen_count"
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode requests in sparse form using categories fitted on the customer data, and write ``indicators``."""
    encoder = CategoryCodes.fit(read_customers(spark, data_dir), CATEGORICAL_FEATURES)
    OutputFolder(spark, output).table("indicators").replace(encoder.indicators())
    return deduplicate_by_key(
        encoder.one_hot(read_table(spark, data_dir, "scoring_requests")),
        "request_id",
        "width",
        "ones",
    )


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric request features with exact medians from the customer data."""
    medians = compute_medians(
        parse_numeric_columns(read_customers(spark, data_dir)), NUMERIC_FEATURES
    )
    requests = deduplicate_by_key(
        parse_numeric_columns(read_table(spark, data_dir, "scoring_requests")),
        "request_id",
        *NUMERIC_FEATURES,
    )
    return fill_missing(
        requests.withColumn(
            "missing_count", total(flag(F.isnull(name)) for name in NUMERIC_FEATURES)
        ),
        medians,
    )


def number_anonymous_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a ``row_id`` within each batch, ordered by request time, to identify results without a customer ID."""
    raw_requests = read_table(spark, data_dir, "scoring_requests")
    requests = deduplicate_by_key(
        raw_requests, "request_id", "batch_id", ID_COLUMN, "requested_at"
    )
    return (
        add_row_index(requests, ["batch_id"], ["requested_at", "request_id"], "row_id")
        .drop("requested_at")
        .withColumn(
            "identified_by", F.when(F.isnull(ID_COLUMN), "row_id").otherwise(ID_COLUMN)
        )
    )


def assign_stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign labelled customers to shuffled, stratified cross-validation folds."""
    customers = select_labelled_rows(read_customers(spark, data_dir)).select(
        ID_COLUMN, LABEL_COLUMN
    )
    return assign_folds(customers, folds, LABEL_COLUMN, seed=seed)


def split_unstratified(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    test_fraction: float = 0.15,
    validation_fraction: float = 0.15,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split all customer rows without stratification and write ``random_splits``, partitioned by split."""
    customers = read_customers(spark, data_dir)
    split_df = split_rows(
        customers, {"test": test_fraction, "validation": validation_fraction}, seed=seed
    )
    stored_df = (
        OutputFolder(spark, output)
        .table("random_splits", partition_by="split")
        .replace(split_df)
    )
    return stored_df.select(ID_COLUMN, TARGET_COLUMN, "split")
