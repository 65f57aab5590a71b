"""Model scoring with weights stored in the registry, and output columns for the predicted probabilities."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.functions.columns import collection_literal, holds
from modelwatch.functions.numbers import finite, logistic
from modelwatch.operators.cleaning import parse_numeric_columns
from modelwatch.operators.joins import join_lookup
from modelwatch.operators.registry import VERSION_ORDER
from modelwatch.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

DECISION_THRESHOLD = 0.5


def weights_by_term() -> Column:
    """Convert a version's ``weights`` to a map from term to the sum of its finite weights; null if ``weights`` is null."""

    def sum_term_weights(term: Column) -> Column:
        term_entries = F.filter(
            "weights",
            lambda entry: (entry["term"] == term) & finite(entry["weight"]).isNotNull(),
        )
        return F.struct(
            term,
            F.aggregate(
                term_entries["weight"], F.lit(0.0), lambda acc, weight: acc + weight
            ),
        )

    return F.map_from_entries(
        F.transform(F.array_distinct(F.array_compact("weights.term")), sum_term_weights)
    )


def has_valid_weights() -> Column:
    """Return whether a version's ``weights`` are non-empty and all finite."""
    return holds(
        (F.size("weights") > 0)
        & F.forall("weights.weight", lambda weight: finite(weight).isNotNull())
    )


def _score_by_terms(df: DataFrame, threshold: float) -> DataFrame:
    """Replace the ``terms`` map column with ``score`` (log-odds), ``probability`` and ``prediction``.

    The terms are ``intercept``, the numeric features (0 if missing), and ``column=value`` for categorical features.
    """
    weight_sql = "coalesce(terms[{}], 0)".format
    term_exprs = [weight_sql("'intercept'")]
    term_exprs += [
        f"{weight_sql(repr(name))} * coalesce({name}, 0)" for name in NUMERIC_FEATURES
    ]
    term_exprs += [
        weight_sql(f"concat('{name}=', {name})") for name in CATEGORICAL_FEATURES
    ]
    return (
        df.withColumn(
            "score", F.expr(f"if(terms is null, null, {' + '.join(term_exprs)})")
        )
        .withColumn("probability", logistic("score"))
        .withColumn("prediction", predicted_class("probability", threshold))
        .drop("terms")
    )


def score_with_terms(
    df: DataFrame,
    weights: Mapping[str, float] | None,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Score rows with one model's ``weights_by_term`` map. Numeric columns must already be parsed."""
    return _score_by_terms(
        df.withColumn(
            "terms", collection_literal(weights or {}, "map<string, double>")
        ),
        threshold,
    )


def route_requests(
    requests: DataFrame, versions: DataFrame, fallback_versions: DataFrame
) -> DataFrame:
    """Join each request to its model version, defaulting to the latest production version in ``fallback_versions``.

    This adds ``model_type``, ``artifact_uri``, ``terms`` and ``registered``, all null for an unknown model.
    """
    default_id = (
        fallback_versions.filter("stage = 'production'")
        .agg(F.max_by("model_id", F.struct(*VERSION_ORDER)))
        .first()[0]
    )
    model_cols = (
        "model_type",
        "artifact_uri",
        weights_by_term().alias("terms"),
        F.lit(True).alias("registered"),
    )
    resolved_requests = requests.withColumn(
        "model_id", F.coalesce("model_id", F.lit(default_id))
    )
    return join_lookup(
        resolved_requests, versions.select("model_id", *model_cols), "model_id"
    )


def score_routed(
    routed_requests: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Score routed requests using their ``terms``. The ``outcome`` is ``scored``, ``not_found`` or ``no_artifact``."""
    outcome = F.expr(
        "if(registered is null, 'not_found', if(terms is null, 'no_artifact', 'scored'))"
    )
    return _score_by_terms(
        parse_numeric_columns(routed_requests).withColumn("outcome", outcome), threshold
    )


def predicted_class(
    probability_col: str, threshold: float = DECISION_THRESHOLD
) -> Column:
    return (F.col(probability_col) > threshold).cast("int")


def class_probabilities(probability: Column) -> list[Column]:
    """Derive ``probability_class_0`` and ``probability_class_1`` from the churn probability."""
    return [
        (1 - probability).alias("probability_class_0"),
        probability.alias("probability_class_1"),
    ]


def risk_response_columns() -> list[Column]:
    """Return the churn risk response columns for a scored customer."""
    return [
        F.coalesce(F.col("customer_id").cast("string"), F.lit("unknown")).alias(
            "customer_ref"
        ),
        F.col("probability").alias("probability_churn"),
        F.col("prediction"),
        F.when(F.col("prediction") == 1, "High").otherwise("Low").alias("churn_risk"),
        F.greatest("probability", 1 - F.col("probability")).alias("confidence"),
    ]
