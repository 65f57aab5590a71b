"""Feature engineering jobs: standalone steps, and full pipelines that are fitted once and reused."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import BinRule, FeatureSettings
from modelwatch.functions.columns import make_struct
from modelwatch.functions.features import (
    DERIVED_FEATURES,
    RATIOS,
    TENURE_EDGES,
    derived,
)
from modelwatch.operators.cleaning import (
    select_labelled_rows,
    parse_numeric_columns,
    deduplicate_by_key,
)
from modelwatch.operators.encoding import CategoryCodes
from modelwatch.operators.feature_chain import FeaturePipeline
from modelwatch.operators.reduction import PrincipalComponents
from modelwatch.operators.scaling import (
    SCALING_METHODS,
    assign_bin,
    get_required_quantile_buckets,
    scale,
)
from modelwatch.operators.selection import rank_features, score_features
from modelwatch.operators.statistics import compute_medians, summarize
from modelwatch.runtime import records_to_dataframe
from modelwatch.schemas import (
    CATEGORICAL_FEATURES,
    CONTINUOUS_FEATURES,
    FEATURES,
    ID_COLUMN,
    LABEL_COLUMN,
    NUMERIC_FEATURES,
)
from modelwatch.sources.inputs import read_customers, read_table
from modelwatch.storage.tables import OutputFolder

TENURE_BINS = BinRule("tenure", "custom", edges=TENURE_EDGES)
CHARGE_QUARTILES = BinRule("monthly_charges", "quantile")

NUMERIC_PIPELINE_SETTINGS = FeatureSettings(
    inputs=NUMERIC_FEATURES,
    derived=("clv", "avg_monthly_charges", "senior_high_charges"),
    fill_missing=False,
    bins=(CHARGE_QUARTILES,),
    scaled=(*CONTINUOUS_FEATURES, "clv", "avg_monthly_charges"),
    interacting=("tenure", "monthly_charges"),
)
FULL_PIPELINE_SETTINGS = FeatureSettings(
    derived=DERIVED_FEATURES,
    bins=(TENURE_BINS, CHARGE_QUARTILES),
    scaled=(*CONTINUOUS_FEATURES, *RATIOS),
    interacting=("tenure", "monthly_charges"),
    keep_best=20,
)


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_numeric_columns(read_customers(spark, data_dir))


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive lifetime value, charge ratios, service counts and flags for every customer row."""
    customers = _load_customers(spark, data_dir)
    median_charge = compute_medians(customers, ["monthly_charges"])["monthly_charges"]
    return customers.withColumns(derived(DERIVED_FEATURES, median_charge)).select(
        ID_COLUMN, *DERIVED_FEATURES
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard, min-max and robust scaling to tenure, monthly charges and total charges."""
    customers = _load_customers(spark, data_dir)
    scaled_columns = [
        scale(name, summary, method).alias(f"{name.removesuffix('_charges')}_{method}")
        for name, summary in summarize(customers, CONTINUOUS_FEATURES, parts=4).items()
        for method in SCALING_METHODS
    ]
    return customers.select(ID_COLUMN, *scaled_columns)


def bin_features(
    spark: SparkSession,
    data_dir: str,
    *,
    bins: Sequence[BinRule] = (
        TENURE_BINS,
        CHARGE_QUARTILES,
        BinRule("total_charges", "width"),
    ),
) -> DataFrame:
    """Bin numeric customer columns by custom edges, quantiles or equal widths."""
    customers = _load_customers(spark, data_dir)
    quantile_columns = [rule.column for rule in bins if rule.strategy == "quantile"]
    summaries = summarize(
        customers,
        [rule.column for rule in bins],
        get_required_quantile_buckets(bins),
        quantile_columns,
    )
    return customers.select(
        ID_COLUMN,
        *(assign_bin(rule, summaries[rule.column]).alias(rule.output) for rule in bins),
    )


def select_features_anova(
    spark: SparkSession, data_dir: str, output: str | None = None, *, keep: int = 15
) -> DataFrame:
    """Rank features by ANOVA F-value and write the top ``keep`` columns to ``selected_features``."""
    return _select_features(
        _load_customers(spark, data_dir), "anova", keep, OutputFolder(spark, output)
    )


def select_features_mutual_info(
    spark: SparkSession, data_dir: str, output: str | None = None, *, keep: int = 15
) -> DataFrame:
    """Rank features by mutual information with churn and write the top ``keep`` columns to ``selected_features``."""
    return _select_features(
        _load_customers(spark, data_dir),
        "mutual_info",
        keep,
        OutputFolder(spark, output),
    )


def select_features_chi2(
    spark: SparkSession, data_dir: str, output: str | None = None, *, keep: int = 15
) -> DataFrame:
    """Rank features by chi-square score, excluding rows with negative values, and write ``selected_features``."""
    customers = _load_customers(spark, data_dir).filter(F.least(*NUMERIC_FEATURES) >= 0)
    return _select_features(customers, "chi2", keep, OutputFolder(spark, output))


def _select_features(
    customers: DataFrame, method: str, keep: int, output_folder: OutputFolder
) -> DataFrame:
    complete_rows = select_labelled_rows(customers).dropna(subset=NUMERIC_FEATURES)
    encoded = CategoryCodes.fit(
        complete_rows, CATEGORICAL_FEATURES, null_as_category=CATEGORICAL_FEATURES
    ).encode(complete_rows)
    scores = score_features(encoded, FEATURES, method, CONTINUOUS_FEATURES)
    ranked_features = rank_features(scores)
    output_folder.table("selected_features").replace(
        encoded.select(ID_COLUMN, LABEL_COLUMN, *ranked_features[:keep])
    )
    return records_to_dataframe(
        output_folder.spark,
        (
            {
                "feature": name,
                "score": scores[name],
                "feature_rank": rank,
                "selected": rank <= keep,
            }
            for rank, name in enumerate(ranked_features, start=1)
        ),
        "feature string, score double, feature_rank int, selected boolean",
    )


def principal_components(
    spark: SparkSession, data_dir: str, output: str | None = None, *, keep: float = 0.95
) -> DataFrame:
    """Project the standardised numeric features onto their top principal components and write ``principal_axes``.

    ``keep`` is the number of components or, if below 1, the fraction of variance they must explain.
    """
    ratio_features = ("clv", "avg_monthly_charges", "charge_per_tenure")
    input_columns = [*CONTINUOUS_FEATURES, *ratio_features]
    complete_rows = (
        _load_customers(spark, data_dir)
        .withColumns(derived(ratio_features))
        .dropna(subset=input_columns)
    )
    pca = PrincipalComponents.fit(complete_rows, input_columns, keep, standardize=True)
    OutputFolder(spark, output).document("principal_axes").write(asdict(pca))
    components = F.array(
        *(
            make_struct(
                component=index, projection=projection, variance_share=variance_ratio
            )
            for index, (projection, variance_ratio) in enumerate(
                zip(pca.coordinates().values(), pca.variance_shares), 1
            )
        )
    )
    typed_components = components.cast(
        "array<struct<component int, projection double, variance_share double>>"
    )
    return complete_rows.select(ID_COLUMN, F.inline(typed_components))


def _fit_and_reload(
    df: DataFrame, settings: FeatureSettings, folder: OutputFolder
) -> FeaturePipeline:
    """Fit, save and reload the pipeline. Using the saved copy guarantees that later jobs get identical features."""
    FeaturePipeline.fit(df, settings).save(folder)
    return FeaturePipeline.load(folder)


def fit_and_apply_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit scaling parameters, bin edges and medians on the customers and use them to transform the requests.

    Writes the fitted pipeline to ``numeric_chain`` and the transformed requests to ``request_features``.
    """
    output_folder = OutputFolder(spark, output)
    pipeline = _fit_and_reload(
        read_customers(spark, data_dir),
        NUMERIC_PIPELINE_SETTINGS,
        output_folder / "numeric_chain",
    )
    requests = deduplicate_by_key(
        read_table(spark, data_dir, "scoring_requests"), "request_id", *NUMERIC_FEATURES
    )
    features = pipeline.transform(requests).selectExpr(
        "request_id",
        *(f"{name} as z_{name}" for name in NUMERIC_PIPELINE_SETTINGS.scaled),
        "tenure_x_monthly_charges as interaction",
        "monthly_charges_bin as charge_bin",
        "senior_high_charges",
    )
    return output_folder.table("request_features").replace(features)


def engineer_and_select_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    settings: FeatureSettings = FULL_PIPELINE_SETTINGS,
) -> DataFrame:
    """Fit the full feature pipeline on the labelled customers, then transform those customers and the requests.

    Writes the fitted ``feature_chain`` and ``features``, partitioned by ``dataset`` (``training`` or ``requests``).
    """
    output_folder = OutputFolder(spark, output)
    labelled_customers = select_labelled_rows(read_customers(spark, data_dir))
    pipeline = _fit_and_reload(
        labelled_customers, settings, output_folder / "feature_chain"
    )
    requests = deduplicate_by_key(
        read_table(spark, data_dir, "scoring_requests"),
        "request_id",
        ID_COLUMN,
        *FEATURES,
    )
    combined = labelled_customers.withColumn("dataset", F.lit("training")).unionByName(
        requests.withColumn("dataset", F.lit("requests")), allowMissingColumns=True
    )
    features = pipeline.transform(combined).select(
        "dataset", "request_id", ID_COLUMN, LABEL_COLUMN, *pipeline.feature_names
    )
    return output_folder.table("features", partition_by="dataset").replace(features)
