"""Pipeline from raw customer columns to model features, shared by training and by batch and stream scoring."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.config import FeatureSettings, build_kwargs
from modelwatch.functions.features import (
    RATIOS,
    SENIOR_HIGH_CHARGES,
    derived,
    polynomial_features,
)
from modelwatch.functions.numbers import finite
from modelwatch.operators.cleaning import parse_numeric_columns, require_columns
from modelwatch.operators.encoding import UNKNOWN_CODE, CategoryCodes
from modelwatch.operators.reduction import PrincipalComponents
from modelwatch.operators.scaling import (
    assign_bin,
    fill_missing,
    get_required_quantile_buckets,
    scale,
)
from modelwatch.operators.selection import rank_features, score_features
from modelwatch.operators.statistics import ColumnSummary, summarize
from modelwatch.runtime import run_concurrently
from modelwatch.storage.tables import OutputFolder


@dataclass(frozen=True)
class FeaturePipeline:
    """A fitted pipeline: parse, derive, encode, impute, bin, scale, add polynomial terms, select and apply PCA.

    Statistics ignore missing values, and binning uses unscaled values. ``transform`` relies only on fitted
    state, so a row gets the same features regardless of its batch.
    """

    settings: FeatureSettings
    summaries: Mapping[str, ColumnSummary]
    codes: CategoryCodes | None = None
    scores: Mapping[str, float | None] | None = None
    axes: PrincipalComponents | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: FeatureSettings = FeatureSettings(),
        fitted_codes: CategoryCodes | None = None,
    ) -> FeaturePipeline:
        """Fit every step on ``df``. A 0/1 ``label`` column is required only for feature selection.

        Pass ``fitted_codes`` to reuse category codes already fitted on exactly the same data.
        """
        require_columns(df, settings.inputs)
        categorical_cols = [
            name for name in settings.inputs if name not in settings.numbers
        ]
        enriched_df = _add_derived_features(df, settings, median_charge=None)
        summary_cols, quantile_cols = _get_columns_needing_statistics(settings)

        def compute_summaries(
            source_df: DataFrame, columns: list[str]
        ) -> dict[str, ColumnSummary]:
            return summarize(
                source_df,
                columns,
                get_required_quantile_buckets(settings.bins),
                sorted(quantile_cols.intersection(columns)),
            )

        summaries, codes = run_concurrently(
            df.sparkSession,
            lambda: compute_summaries(
                enriched_df, sorted(summary_cols.difference(categorical_cols))
            ),
            lambda: (
                (
                    fitted_codes
                    or CategoryCodes.fit(df, categorical_cols, categorical_cols)
                )
                if categorical_cols
                else None
            ),
        )
        if encoded_cols := sorted(summary_cols.intersection(categorical_cols)):
            summaries |= compute_summaries(codes.encode(df), encoded_cols)

        pipeline = cls(settings, summaries, codes)
        if settings.keep_best:
            continuous_cols = [
                *_get_nullable_numeric_features(settings),
                *pipeline._products(),
            ]
            scores = score_features(
                pipeline.transform(df),
                pipeline.feature_names,
                settings.selection,
                continuous_cols,
            )
            pipeline = replace(pipeline, scores=scores)
        if settings.components:
            names = pipeline.feature_names
            complete_df = pipeline.transform(df).dropna(subset=names)
            pipeline = replace(
                pipeline,
                axes=PrincipalComponents.fit(
                    complete_df, names, settings.components, standardize=False
                ),
            )
        return pipeline

    @property
    def feature_names(self) -> list[str]:
        """The output columns of ``transform`` to use as model inputs."""
        if self.axes:
            return list(self.axes.coordinates())
        settings = self.settings
        bin_cols = [rule.output for rule in settings.bins]
        names = [*settings.inputs, *settings.derived, *bin_cols, *self._products()]
        selected_names = (
            rank_features(self.scores)[: settings.keep_best] if self.scores else names
        )
        return [name for name in names if name in selected_names]

    def transform(self, df: DataFrame) -> DataFrame:
        """Convert the input columns to numeric values and add the engineered features. No rows are dropped."""
        settings = self.settings
        summaries = self.summaries
        median_charge = (
            summaries["monthly_charges"].median
            if SENIOR_HIGH_CHARGES in settings.derived
            else None
        )
        df = _add_derived_features(
            require_columns(df, settings.inputs), settings, median_charge
        )
        if self.codes:
            df = self.codes.encode(df)
        if settings.fill_missing:
            df = fill_missing(
                df,
                {
                    name: summaries[name].median
                    for name in _get_nullable_numeric_features(settings)
                },
                default=0.0,
            )
        bin_cols = {
            rule.output: assign_bin(rule, summaries[rule.column])
            for rule in settings.bins
        }
        scaled_cols = {
            name: scale(name, summaries[name], settings.scaling)
            for name in settings.scaled
        }
        if settings.fill_missing:
            bin_cols = {
                name: F.coalesce(bin_index, F.lit(UNKNOWN_CODE))
                for name, bin_index in bin_cols.items()
            }
            scaled_cols = {
                name: F.coalesce(value, F.lit(0.0))
                for name, value in scaled_cols.items()
            }
        df = df.withColumns(bin_cols | scaled_cols).withColumns(self._products())
        return df.withColumns(self.axes.coordinates()) if self.axes else df

    def save(self, folder: OutputFolder) -> None:
        """Persist the fitted state.

        The state document is written last and references its own codes table, so the two stay consistent.
        """
        codes_table_name = self.codes and f"codes-{uuid.uuid4().hex}"
        if self.codes:
            self.codes.save(folder.table(codes_table_name))
        folder.document("state").write(
            {
                "settings": asdict(self.settings),
                "summaries": {
                    name: asdict(summary) for name, summary in self.summaries.items()
                },
                "codes": codes_table_name,
                "scores": self.scores,
                "axes": self.axes and asdict(self.axes),
            }
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> FeaturePipeline:
        state = folder.document("state").read()
        return cls(
            FeatureSettings(**build_kwargs(FeatureSettings, state["settings"])),
            {
                name: ColumnSummary(**summary)
                for name, summary in state["summaries"].items()
            },
            state["codes"] and CategoryCodes.load(folder.table(state["codes"])),
            state["scores"],
            state["axes"] and PrincipalComponents(**state["axes"]),
        )

    def _products(self) -> dict[str, Column]:
        return polynomial_features(
            self.settings.interacting, self.settings.degree, self.settings.with_powers
        )


def _get_nullable_numeric_features(settings: FeatureSettings) -> Sequence[str]:
    """Return the nullable numeric features. Counts and flags are never null."""
    numeric_cols = [name for name in settings.inputs if name in settings.numbers]
    return [*numeric_cols, *(name for name in settings.derived if name in RATIOS)]


def _get_columns_needing_statistics(
    settings: FeatureSettings,
) -> tuple[set[str], set[str]]:
    """Return the columns that need summary statistics and the subset that also needs quantiles."""
    quantile_cols = {
        rule.column for rule in settings.bins if rule.strategy == "quantile"
    }
    if settings.fill_missing:
        quantile_cols.update(_get_nullable_numeric_features(settings))
    if settings.scaling == "robust":
        quantile_cols.update(settings.scaled)
    if SENIOR_HIGH_CHARGES in settings.derived:
        quantile_cols.add("monthly_charges")
    return {
        *quantile_cols,
        *settings.scaled,
        *(rule.column for rule in settings.bins),
    }, quantile_cols


def _add_derived_features(
    df: DataFrame, settings: FeatureSettings, median_charge: float | None
) -> DataFrame:
    features = derived(settings.derived, median_charge)
    sanitized_features = {
        name: finite(value) if name in RATIOS else value
        for name, value in features.items()
    }
    return parse_numeric_columns(df, settings.numbers).withColumns(sanitized_features)
