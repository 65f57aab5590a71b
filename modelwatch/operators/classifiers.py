"""Supported classifier types, implemented as MLlib models bundled with their feature pipeline."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml import classification as mllib
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwatch.config import SEED, FeatureSettings, require_one_of
from modelwatch.operators import boosting, deep_forest, evaluation, forest, logistic
from modelwatch.operators.binned_trees import MAX_DEPTH, BinnedRows
from modelwatch.operators.encoding import CategoryCodes
from modelwatch.operators.feature_chain import FeaturePipeline
from modelwatch.operators.scoring import DECISION_THRESHOLD, predicted_class
from modelwatch.runtime import (
    checkpoint,
    run_concurrently,
    materialize,
    collect_records,
)
from modelwatch.schemas import LABEL_COLUMN
from modelwatch.storage.tables import OutputFolder

Params = Mapping[str, Any]

# Training makes hundreds of passes over the data, so partitions should be neither tiny nor too large to cache.
_MIN_ROWS_PER_TASK = 4_000
_MIN_ROWS_PER_LINEAR_TASK = 25_000
_MAX_ROWS_PER_TASK = 1_000_000
_DUPLICATES_PER_SALT = 256
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# A pass over binned rows is much cheaper per row than an MLlib pass, but has higher startup overhead.
_MIN_ROWS_TO_BIN = 500_000
# An evaluation-only forest does not need a pass per tree level, so binning pays off on much smaller datasets.
_MIN_ROWS_TO_JUDGE_BINNED = 20_000


def _build_boosted_trees(params: Params, row_count: int) -> Estimator:
    return mllib.GBTClassifier(
        maxIter=params["n_estimators"],
        maxDepth=params["max_depth"],
        stepSize=params["learning_rate"],
        subsamplingRate=params["subsample"],
        featureSubsetStrategy=str(float(params["feature_share"])),
        minInstancesPerNode=params["min_samples_leaf"],
        seed=params["seed"],
    )


def _build_random_forest(params: Params, row_count: int) -> Estimator:
    return mllib.RandomForestClassifier(
        numTrees=params["n_estimators"],
        maxDepth=params["max_depth"],
        minInstancesPerNode=params["min_samples_leaf"],
        featureSubsetStrategy=params["max_features"],
        bootstrap=params["bootstrap"],
        cacheNodeIds=True,
        seed=params["seed"],
    )


def _build_logistic_regression(params: Params, row_count: int) -> Estimator:
    """Build the estimator, rescaling ``C`` because it applies to the summed loss while MLlib uses the mean loss."""
    return mllib.LogisticRegression(
        regParam=1 / (params["C"] * row_count),
        elasticNetParam=logistic.l1_share(params),
        maxIter=params["max_iter"],
        tol=params["tolerance"],
        standardization=params["standardize"],
        family="binomial",
    )


def _build_linear_svm(params: Params, row_count: int) -> Estimator:
    return mllib.LinearSVC(
        regParam=1 / (params["C"] * row_count),
        maxIter=params["max_iter"],
        tol=params["tolerance"],
    )


@dataclass(frozen=True)
class ModelKind:
    build: Callable[[Params, int], Estimator]
    fitted_class: type[Model]
    defaults: Params


_BOOSTING_DEFAULTS = {
    "n_estimators": 100,
    "max_depth": 5,
    "learning_rate": 0.1,
    "subsample": 0.8,
    "feature_share": 0.8,
}
MODEL_KINDS = {
    "boosted_trees": ModelKind(
        _build_boosted_trees,
        mllib.GBTClassificationModel,
        {**_BOOSTING_DEFAULTS, "min_samples_leaf": 1, "seed": SEED},
    ),
    "leafwise_boosting": ModelKind(
        _build_boosted_trees,
        mllib.GBTClassificationModel,
        {**_BOOSTING_DEFAULTS, "num_leaves": 32, "min_samples_leaf": 20, "seed": SEED},
    ),
    "random_forest": ModelKind(
        _build_random_forest,
        mllib.RandomForestClassificationModel,
        {
            "n_estimators": 100,
            "max_depth": 10,
            "min_samples_leaf": 1,
            "max_features": "sqrt",
            "bootstrap": True,
            "seed": SEED,
        },
    ),
    "logistic_regression": ModelKind(
        _build_logistic_regression,
        mllib.LogisticRegressionModel,
        {
            "C": 1.0,
            "penalty": "l2",
            "l1_ratio": 0.5,
            "max_iter": 1000,
            "tolerance": 1e-6,
            "standardize": True,
        },
    ),
    "svm": ModelKind(
        _build_linear_svm,
        mllib.LinearSVCModel,
        {"C": 1.0, "max_iter": 100, "tolerance": 1e-4},
    ),
}


@dataclass(frozen=True)
class ChurnModel:
    """A fitted classifier with everything needed to score raw customer rows."""

    model_type: str
    params: Params
    features: FeaturePipeline
    classifier: Model
    binned_forest: forest.Forest | None = field(default=None, repr=False, compare=False)

    def score(self, rows: DataFrame, cut_off: float = DECISION_THRESHOLD) -> DataFrame:
        """Apply the feature pipeline and add a ranking ``score``, churn ``probability`` and ``prediction``.

        Models without probability output predict from the sign of the score and use that 0/1 class as the probability.
        """
        features_df = self.features.transform(rows)
        if self.binned_forest:
            scored_df = features_df.withColumn(
                "score", self.binned_forest.probability(self.features.feature_names)
            )
            return scored_df.withColumns(
                {
                    "probability": F.col("score"),
                    "prediction": predicted_class("score", cut_off),
                }
            )
        predictions_df = self.classifier.transform(
            _with_feature_vector(features_df, self.features)
        )
        if self.classifier.hasParam("probabilityCol"):
            score = probability = vector_to_array("probability")[1]
        else:
            score = vector_to_array("rawPrediction")[1]
            probability = (score > 0).cast("double")
        scored_df = predictions_df.select(
            *features_df.columns, score.alias("score"), probability.alias("probability")
        )
        return scored_df.withColumn(
            "prediction", predicted_class("probability", cut_off)
        )

    def importances(self) -> dict[str, float]:
        """Return impurity-based feature importances, or an empty dict if the model is not tree-based."""
        if not hasattr(type(self.classifier), "featureImportances"):
            return {}
        return dict(
            zip(
                self.features.feature_names,
                self.classifier.featureImportances.toArray().tolist(),
            )
        )

    def weights(self) -> dict[str, float]:
        """Return a linear model's coefficients by feature name, plus its ``intercept``."""
        coefficients = zip(
            self.features.feature_names, self.classifier.coefficients.toArray().tolist()
        )
        return {**dict(coefficients), "intercept": self.classifier.intercept}

    def save(self, folder: OutputFolder) -> None:
        parts_dir = f"parts-{uuid.uuid4().hex}"
        run_concurrently(
            folder.spark,
            lambda: self.features.save(folder / parts_dir / "features"),
            lambda: self.classifier.save((folder / parts_dir / "classifier").path),
        )
        folder.document("model").write(
            {"model_type": self.model_type, "params": self.params, "parts": parts_dir}
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> ChurnModel:
        metadata = folder.document("model").read()
        parts_dir = folder / metadata["parts"]
        classifier = MODEL_KINDS[metadata["model_type"]].fitted_class.load(
            (parts_dir / "classifier").path
        )
        return cls(
            metadata["model_type"],
            metadata["params"],
            FeaturePipeline.load(parts_dir / "features"),
            classifier,
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled training data, vectorised once and reused across fits."""

    features: FeaturePipeline
    vectors: DataFrame
    row_count: int
    _binning: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def prepare(
        cls,
        rows: DataFrame,
        settings: FeatureSettings = FeatureSettings(),
        known_codes: CategoryCodes | None = None,
    ) -> TrainingSet:
        features, row_count = _fit_features(rows, settings, known_codes)
        partitioned_df = _repartition_deterministically(
            features.transform(rows).select(LABEL_COLUMN, *features.feature_names),
            row_count,
        )
        return cls(
            features,
            checkpoint(
                _with_feature_vector(partitioned_df, features).select(
                    "features", LABEL_COLUMN
                )
            ),
            row_count,
        )

    def vectors_of(self, holdout_df: DataFrame) -> DataFrame:
        """Vectorise and checkpoint holdout data so multiple models can be evaluated without transforming it again."""
        return checkpoint(
            _with_feature_vector(
                self.features.transform(holdout_df), self.features
            ).select("features", LABEL_COLUMN)
        )

    def fit(self, model_type: str, overrides: Params | None = None) -> ChurnModel:
        """Fit a model using the default hyperparameters for its type, with any overrides applied."""
        params = hyperparameters(model_type, overrides)
        estimator = MODEL_KINDS[model_type].build(params, self.row_count)
        vectors = self.vectors
        if (
            self.row_count >= _MIN_ROWS_TO_BIN
            and 1 <= params.get("max_depth", 0) <= MAX_DEPTH
        ):
            # copy() triggers MLlib's hyperparameter validation.
            estimator = estimator.copy()
            if isinstance(estimator, mllib.RandomForestClassifier):
                return ChurnModel(
                    model_type,
                    params,
                    self.features,
                    *forest.fit(estimator, self.binned()),
                )
            return ChurnModel(
                model_type,
                params,
                self.features,
                boosting.fit(estimator, self.binned()),
            )
        # Declaring both classes in the label metadata allows fitting without positive examples. Logistic
        # regression handles that case itself and would infer from the metadata that positives exist.
        if not isinstance(estimator, mllib.LogisticRegression):
            vectors = vectors.withMetadata(LABEL_COLUMN, _BINARY_LABEL_METADATA)
        if estimator.hasParam("fitIntercept"):
            vectors = vectors.coalesce(
                math.ceil(self.row_count / _MIN_ROWS_PER_LINEAR_TASK)
            )
        return ChurnModel(model_type, params, self.features, estimator.fit(vectors))

    def binned(self) -> BinnedRows:
        with self._binning:
            return self._binned

    @cached_property
    def _binned(self) -> BinnedRows:
        return BinnedRows.of(self.vectors, self.row_count)


@dataclass(frozen=True)
class Holdout:
    """Labelled holdout data for evaluating hyperparameter settings, each fitted on the full training set."""

    training: TrainingSet
    vectors: DataFrame
    row_count: int
    _binning: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def prepare(cls, training: TrainingSet, rows: DataFrame) -> Holdout:
        vectors = training.vectors_of(rows)
        return cls(training, vectors, vectors.count())

    def correct_rows(self, model_type: str, overrides: Params | None = None) -> int:
        """Fit a model and count its correct predictions on the holdout set. The model is discarded."""
        training = self.training
        params = hyperparameters(model_type, overrides)
        # copy() triggers MLlib's hyperparameter validation.
        estimator = MODEL_KINDS[model_type].build(params, training.row_count).copy()
        is_forest = isinstance(estimator, mllib.RandomForestClassifier)
        if (
            is_forest
            and params["max_depth"]
            and training.row_count >= _MIN_ROWS_TO_JUDGE_BINNED
        ):
            with self._binning:
                binned_holdout = self._binned
            return deep_forest.correct_rows(
                estimator, training.binned(), binned_holdout
            )
        if (
            isinstance(estimator, mllib.GBTClassifier)
            and 1 <= params["max_depth"] <= MAX_DEPTH
        ):
            classifier = boosting.fit_among_many(estimator, training.binned())
        else:
            classifier = training.fit(model_type, overrides).classifier
        return (
            classifier.transform(self.vectors)
            .filter(F.col("prediction") == F.col(LABEL_COLUMN))
            .count()
        )

    @cached_property
    def _binned(self) -> BinnedRows:
        return BinnedRows.by(
            self.training.binned().thresholds, self.vectors, self.row_count
        )


def held_out_f1_scores(
    rows: DataFrame,
    holdout_df: DataFrame,
    model_type: str,
    settings: Sequence[Params],
    known_codes: CategoryCodes | None = None,
) -> list[float]:
    """Fit one model per hyperparameter setting on ``rows`` and return the weighted F1 scores on ``holdout_df``.

    Logistic regression models are fitted together in shared passes over the data; other types are fitted separately.
    """
    if model_type == "logistic_regression":
        params = [hyperparameters(model_type, overrides) for overrides in settings]
        features, _ = _fit_features(rows, FeatureSettings(), known_codes)
        feature_names = features.feature_names
        weights = logistic.fit_weights(features.transform(rows), feature_names, params)
        return logistic.compute_weighted_f1_scores(
            features.transform(holdout_df), feature_names, weights
        )

    training = TrainingSet.prepare(rows, known_codes=known_codes)
    holdout_vectors = training.vectors_of(holdout_df)

    def fit_and_evaluate(overrides: Params) -> float:
        predictions_df = training.fit(model_type, overrides).classifier.transform(
            holdout_vectors
        )
        return MulticlassClassificationEvaluator(metricName="f1").evaluate(
            predictions_df
        )

    return run_concurrently(
        rows.sparkSession,
        *(partial(fit_and_evaluate, overrides) for overrides in settings),
        at_once=2,
    )


def _fit_features(
    rows: DataFrame, settings: FeatureSettings, codes: CategoryCodes | None
) -> tuple[FeaturePipeline, int]:
    """Fit the feature pipeline and return it with the row count. Raise ``ValueError`` if the input is empty."""
    features, row_count = run_concurrently(
        rows.sparkSession,
        lambda: FeaturePipeline.fit(rows, settings, codes),
        rows.count,
    )
    if not row_count:
        raise ValueError("there are no labelled rows to train on")
    return features, row_count


def _repartition_deterministically(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort so that partition assignment and row order depend only on the data values.

    MLlib samples per partition, so this makes the model reproducible across clusters, file layouts and retries.
    Partition count and size both grow with the input. Heavily duplicated rows are salted in batches to avoid skew.
    """
    num_partitions = math.ceil(
        max(math.sqrt(row_count / _MIN_ROWS_PER_TASK), row_count / _MAX_ROWS_PER_TASK)
    )
    return (
        rows.groupBy(rows.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_dealt",
            F.expr(f"explode(sequence(0L, _copies - 1, {_DUPLICATES_PER_SALT}L))"),
        )
        .repartition(num_partitions, *rows.columns, "_dealt")
        .sortWithinPartitions(rows.columns)
        .withColumn(
            "_copy",
            F.expr(
                f"explode(sequence(1L, least(_copies - _dealt, {_DUPLICATES_PER_SALT})))"
            ),
        )
        .select(rows.columns)
    )


def hyperparameters(model_type: str, overrides: Params | None = None) -> dict[str, Any]:
    """Return the effective hyperparameters: the model type's defaults merged with the overrides.

    Unknown model types and parameter names are rejected. MLlib grows trees level-wise, so ``num_leaves`` is
    converted to the largest ``max_depth`` within that leaf limit. A larger explicit depth raises ``ValueError``.
    """
    overrides = overrides or {}
    require_parameters(model_type, overrides)
    params = {**MODEL_KINDS[model_type].defaults, **overrides}
    if "num_leaves" in params:
        depth_limit = int(params["num_leaves"]).bit_length() - 1
        params["max_depth"] = overrides.get("max_depth", depth_limit)
        if not 1 <= params["max_depth"] <= depth_limit:
            raise ValueError(
                f"trees of depth {params['max_depth']} cannot be kept to {params['num_leaves']} leaves"
            )
    return params


def require_parameters(model_type: str, param_names: Iterable[str]) -> None:
    require_one_of("model type", model_type, MODEL_KINDS)
    for name in param_names:
        require_one_of(
            f"{model_type} parameter", name, MODEL_KINDS[model_type].defaults
        )


def measure(scored_df: DataFrame) -> dict[str, Any]:
    """Return ``row_count``, the five metrics and the confusion matrix for labelled ``ChurnModel.score`` output."""
    predictions_df = scored_df.selectExpr(
        "'' as model_id",
        f"{LABEL_COLUMN} as actual",
        "prediction as predicted",
        "score",
    )
    outcome_counts = materialize(
        evaluation.count_outcomes(predictions_df, ["model_id"], "predicted", "score")
    )
    metrics_df = evaluation.evaluate(
        outcome_counts, ["model_id"], *evaluation.confusion_matrix_aggregates()
    ).drop("model_id")
    return next(
        iter(collect_records(metrics_df)),
        dict.fromkeys(metrics_df.columns) | {"row_count": 0},
    )


def _with_feature_vector(
    features_df: DataFrame, features: FeaturePipeline
) -> DataFrame:
    return VectorAssembler(
        inputCols=features.feature_names, outputCol="features"
    ).transform(features_df)
