"""Fit and evaluate logistic regressions for many regularization settings in shared passes over the data.

MLlib re-reads and converts the data for every parameter set, then scans it dozens of times. Here one pass
aggregates the loss, gradient and Hessian for all parameter sets, and a few Newton steps reach the same optima.
Only those aggregates, whose size depends on the number of features, are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwatch.config import require_one_of
from modelwatch.runtime import checkpoint
from modelwatch.schemas import LABEL_COLUMN

# Small enough for a chunk to stay in the CPU cache while all parameter sets are evaluated.
_ROWS_PER_CHUNK = 2000
_MAX_SWEEPS = 2000
_CONVERGENCE_TOLERANCE = 1e-9


def l1_share(params: Mapping[str, Any]) -> float:
    """Return the elastic net mixing ratio: 1 for a pure L1 penalty, 0 for pure L2."""
    l1_ratios = {"l1": 1.0, "l2": 0.0, "elasticnet": params["l1_ratio"]}
    require_one_of("penalty", params["penalty"], l1_ratios)
    return l1_ratios[params["penalty"]]


def fit_weights(
    df: DataFrame, features: Sequence[str], param_grid: Sequence[Mapping[str, Any]]
) -> np.ndarray:
    """Fit each ``logistic_regression`` parameter set and return its intercept followed by its feature weights.

    Constant features get zero weight, and single-class data yields an infinite intercept.
    """
    df = df.select(LABEL_COLUMN, *features)
    l1_ratios = list(map(l1_share, param_grid))
    origin = np.array(df.first(), float)
    if not all(
        params["C"] > 0 and 0 <= l1_ratio <= 1
        for params, l1_ratio in zip(param_grid, l1_ratios)
    ):
        raise ValueError("C must be positive, and l1_ratio must lie from 0 to 1")
    blocks_df = checkpoint(_pack_blocks(df))
    moments = _sum_over_blocks(
        blocks_df, partial(_compute_shifted_moments, origin), (len(origin) + 1,) * 2
    )
    count = moments[0, 0]
    shift = moments[0, 1:] / moments[0, 0]
    centre = origin + shift
    covariance = moments[1:, 1:] / count - np.outer(shift, shift)
    if (base_rate := centre[0]) in (0, 1):
        return np.array(
            [[math.inf if base_rate else -math.inf, *np.zeros(len(features))]]
            * len(param_grid)
        )
    initial_weights = np.array(
        [math.log(base_rate / (1 - base_rate)), *np.zeros(len(features))]
    )
    spread = np.sqrt(
        np.where(
            covariance.diagonal() > 0, covariance.diagonal() * count / (count - 1), 1
        )
    )
    centre[0], spread[0] = 0, 1
    initial_derivatives = _compute_intercept_only_derivatives(
        base_rate, covariance / np.outer(spread, spread)
    )

    states = []
    for params, l1_ratio in zip(param_grid, l1_ratios):
        reg_strength = (np.arange(len(initial_weights)) > 0) / (params["C"] * count)
        penalty_scale = 1 if params["standardize"] else spread
        l1 = reg_strength * l1_ratio / penalty_scale
        l2 = reg_strength * (1 - l1_ratio) / penalty_scale**2
        states.append(
            _OptimizerState(
                l1,
                l2,
                params["tolerance"],
                params["max_iter"],
                initial_weights,
                initial_weights,
            )
        )
        if params["max_iter"] > 0:
            states[-1].advance(*initial_derivatives)
    while active_states := [state for state in states if state.steps_left > 0]:
        derivatives_fn = partial(
            _compute_derivatives,
            np.array([state.weights for state in active_states]),
            centre,
            spread,
        )
        for state, mean in zip(
            active_states,
            _sum_over_blocks(
                blocks_df,
                derivatives_fn,
                (len(active_states), len(initial_weights) + 2, len(initial_weights)),
            )
            / count,
        ):
            state.advance(mean[0, 0], mean[1], mean[2:])

    weights = np.array([state.weights for state in states]) / spread
    weights[:, 0] -= weights[:, 1:] @ centre[1:]
    return weights


def compute_weighted_f1_scores(
    df: DataFrame, features: Sequence[str], weights: np.ndarray
) -> list[float]:
    """Return the support-weighted F1 score on ``df`` for each model from ``fit_weights``."""
    confusion = _sum_over_blocks(
        _pack_blocks(df.select(LABEL_COLUMN, *features)),
        partial(_compute_confusion_matrices, weights),
        (2, 2, len(weights)),
    )
    actual = confusion.sum(axis=1)
    predicted = confusion.sum(axis=0)
    correct = confusion[[0, 1], [0, 1]]
    per_class_f1 = 2 * correct / np.maximum(actual + predicted, 1)
    return (
        (per_class_f1 * actual).sum(axis=0) / np.maximum(actual.sum(axis=0), 1)
    ).tolist()


@dataclass
class _OptimizerState:
    """Optimizer state for one parameter set.

    ``weights`` is the next candidate to evaluate; ``best`` holds the weights with the lowest ``objective`` so far.
    """

    l1: np.ndarray
    l2: np.ndarray
    tolerance: float
    steps_left: int
    weights: np.ndarray
    best: np.ndarray
    objective: float = math.inf

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step, or halve the previous step if it increased the objective.

        Optimization stops once the expected relative decrease is within the tolerance.
        """
        self.steps_left -= 1
        objective = loss + self._penalty(self.weights)
        if objective > self.objective:
            self.weights = (self.best + self.weights) / 2
            return
        self.best, self.objective = self.weights, objective
        self.weights = self._lowest_point(gradient, hessian)
        expected_decrease = (
            gradient @ (self.best - self.weights)
            + self._penalty(self.best)
            - self._penalty(self.weights)
        )
        if expected_decrease <= self.tolerance * objective:
            self.steps_left = 0

    def _penalty(self, weights: np.ndarray) -> float:
        return self.l1 @ np.abs(weights) + self.l2 @ weights**2 / 2

    def _lowest_point(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Minimize the penalized quadratic approximation of the loss by coordinate descent."""
        weights = self.best.tolist()
        current_gradient = gradient.copy()
        diagonal = hessian.diagonal().tolist()
        for _ in range(_MAX_SWEEPS):
            max_change = 0.0
            for index in np.flatnonzero(diagonal):
                linear_term = diagonal[index] * weights[index] - current_gradient[index]
                new_weight = math.copysign(
                    max(abs(linear_term) - self.l1[index], 0), linear_term
                ) / (diagonal[index] + self.l2[index])
                current_gradient += hessian[index] * (new_weight - weights[index])
                max_change, weights[index] = (
                    max(max_change, abs(new_weight - weights[index])),
                    new_weight,
                )
            if max_change < _CONVERGENCE_TOLERANCE:
                break
        return np.array(weights)


def _pack_blocks(df: DataFrame) -> DataFrame:
    """Serialize each Arrow batch into a compressed ``block`` so that later passes avoid per-value conversion."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.RecordBatch.from_pydict({"block": [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(serialize_batches, "block binary")


def _sum_over_blocks(
    blocks_df: DataFrame,
    stats_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``stats_fn`` over all packed rows, passing it one chunk at a time as a (columns, rows) array."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(shape)
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for block in (block for batch in batches for block in batch["block"]):
            record_batch = pa.ipc.open_stream(
                block.as_py(), options=options
            ).read_next_batch()
            columns = np.array(
                [column.to_numpy() for column in record_batch.columns], float
            )
            for start in range(0, record_batch.num_rows, _ROWS_PER_CHUNK):
                partial_sums += stats_fn(columns[:, start : start + _ROWS_PER_CHUNK])
        yield pa.RecordBatch.from_pydict(
            {"place": np.arange(partial_sums.size), "part": partial_sums.ravel()}
        )

    sums = (
        blocks_df.mapInArrow(aggregate_partition, "place bigint, part double")
        .groupBy("place")
        .agg(F.sum("part"))
        .collect()
    )
    totals = np.zeros(shape)
    totals.flat[[index for index, _ in sums]] = [value for _, value in sums]
    return totals


def _compute_shifted_moments(origin: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the count, sums and cross-products of the data shifted by ``origin``.

    ``origin`` is a row of the data, so constant columns shift to exactly 0.
    """
    shifted = np.vstack([np.ones(columns.shape[1]), columns - origin[:, None]])
    return shifted @ shifted.T


def _compute_intercept_only_derivatives(
    base_rate: float, covariance: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean loss, gradient and Hessian of the intercept-only model without a pass over the data."""
    gradient = -covariance[0]
    cross_products = np.identity(len(covariance))
    gradient[0], cross_products[1:, 1:] = 0, covariance[1:, 1:]
    return (
        -base_rate * math.log(base_rate) - (1 - base_rate) * math.log(1 - base_rate),
        gradient,
        base_rate * (1 - base_rate) * cross_products,
    )


def _compute_derivatives(
    weights: np.ndarray, centre: np.ndarray, spread: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return one matrix per model, with the loss in row 0, the gradient in row 1 and the Hessian in the rest."""
    labels = columns[0]
    values = (columns - centre[:, None]) / spread[:, None]
    values[0] = 1
    margins = weights @ values
    odds = np.exp(-np.abs(margins))
    max_prob = 1 / (1 + odds)
    derivatives = np.empty((len(weights), len(values) + 2, len(values)))
    derivatives[:, 0] = (
        np.log1p(odds) + np.maximum(margins, 0) - margins * labels
    ).sum(axis=1, keepdims=True)
    derivatives[:, 1] = (
        np.where(margins > 0, max_prob, odds * max_prob) - labels
    ) @ values.T
    weighted_values = np.empty_like(values)
    for model_derivatives, variance in zip(derivatives, odds * max_prob**2):
        model_derivatives[2:] = (
            np.multiply(values, variance, out=weighted_values) @ values.T
        )
    return derivatives


def _compute_confusion_matrices(weights: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return row counts indexed by actual class, predicted class and model."""
    predicts_churn = weights[:, :1] + weights[:, 1:] @ columns[1:] > 0
    predictions_by_label = (predicts_churn[:, columns[0] == label] for label in (0, 1))
    return np.array(
        [
            [(~predictions).sum(axis=1), predictions.sum(axis=1)]
            for predictions in predictions_by_label
        ]
    )
