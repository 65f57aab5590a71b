"""Principal component analysis (PCA) of numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.functions.columns import quoted
from modelwatch.operators.statistics import compute_co_moments


@dataclass(frozen=True)
class PrincipalComponents:
    """The top principal components of centered data, each signed so its largest-magnitude loading is positive."""

    columns: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    loadings: Sequence[Sequence[float]]
    variance_shares: Sequence[float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        n_components: float,
        *,
        standardize: bool,
    ) -> PrincipalComponents:
        """Fit the components from the covariance matrix in a single scan. Expects rows without nulls.

        ``n_components`` is the number of components or, if below 1, the fraction of variance they must explain.
        """
        moments = compute_co_moments(df, columns)
        covariances = np.array(
            [[moments[a, b].covariance for b in columns] for a in columns]
        )
        means = [moments[name, name].means[0] for name in columns]
        scales = [
            (math.sqrt(variance) or 1.0) if standardize else 1.0
            for variance in covariances.diagonal()
        ]
        if not covariances.trace():
            return cls(list(columns), means, scales, [], [])

        eigenvalues, eigenvectors = np.linalg.eigh(
            covariances / np.outer(scales, scales)
        )
        variance_ratios = eigenvalues[::-1] / eigenvalues.sum()
        k = (
            int(n_components)
            if n_components >= 1
            else int(np.searchsorted(np.cumsum(variance_ratios), n_components - 1e-12))
            + 1
        )
        components = [
            vector * np.sign(vector[np.argmax(np.abs(vector))])
            for vector in eigenvectors.T[::-1][:k]
        ]
        return cls(
            list(columns),
            means,
            scales,
            [component.tolist() for component in components],
            variance_ratios[:k].tolist(),
        )

    def coordinates(self) -> dict[str, Column]:
        """Return expressions that project a row onto each component, keyed ``pc_1``, ``pc_2`` and so on."""
        scaled_exprs = [
            f"({quoted(name)} - {mean!r}D) / {scale!r}D"
            for name, mean, scale in zip(self.columns, self.means, self.deviations)
        ]
        return {
            f"pc_{index}": F.expr(
                " + ".join(
                    f"{expr} * {loading!r}D"
                    for expr, loading in zip(scaled_exprs, component)
                )
            )
            for index, component in enumerate(self.loadings, start=1)
        }
