"""A binary linear-chain conditional random field (CRF) over concatenated token sequences.

A tag sequence's score is the sum of its positive tokens' scores, plus ``coupling`` for each adjacent pair of
positive tokens. With negative tags at the sequence boundaries, any 2x2 transition matrix reduces to this form.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_SCORE = 60
_LBFGS_HISTORY_SIZE = 6


class Marginals(NamedTuple):
    """Per-token positive probabilities, the expected number of adjacent positive pairs, and the sum of log Z."""

    tokens: np.ndarray
    pairs: float
    log_partition: float


class Weights(NamedTuple):
    features: np.ndarray
    bias: float
    coupling: float


def forward_backward(
    scores: np.ndarray, bounds: np.ndarray, coupling: float
) -> Marginals:
    """Compute exact marginals for the sequences delimited by ``bounds``."""
    # Insert separator tokens that are always negative, which makes adjacent sequences independent.
    is_token = np.insert(np.ones(len(scores), bool), bounds, False)
    odds = np.zeros(len(is_token))
    coupling_factor = math.exp(min(coupling, _MAX_SCORE))
    odds[is_token] = np.exp(np.minimum(scores, _MAX_SCORE))
    forward = _forward_odds(odds, coupling_factor)
    backward = np.append(_forward_odds(odds[::-1], coupling_factor)[-2::-1], 0)
    pair_odds = coupling_factor * forward * backward
    total = 1 + forward + backward + pair_odds
    return Marginals(
        ((forward + pair_odds) / total)[is_token],
        (pair_odds / total).sum(),
        np.log1p(forward).sum(),
    )


def _forward_odds(odds: np.ndarray, coupling_factor: float) -> np.ndarray:
    """Compute the odds that each token is positive, given the tokens up to and including it.

    The chain is split into blocks for vectorisation. The first pass computes each block's 2x2 transfer
    matrix. Composing these matrices gives each block its initial odds for the second pass.
    """
    block_size = math.isqrt(len(odds)) + 1
    blocks = np.pad(odds, (0, -len(odds) % block_size)).reshape(-1, block_size).T.copy()
    neg, pos = np.eye(2)[:, :, None]
    for row in blocks:
        neg, pos = neg + pos, row * (neg + coupling_factor * pos)
        neg, pos = neg / (neg[0] + pos[0]), pos / (neg[0] + pos[0])

    initial_odds = [0.0]
    for neg_to_neg, pos_to_neg, neg_to_pos, pos_to_pos in zip(
        *neg.tolist(), *pos.tolist()
    ):
        initial_odds.append(
            (neg_to_pos + pos_to_pos * initial_odds[-1])
            / (neg_to_neg + pos_to_neg * initial_odds[-1])
        )
    prev_odds = np.array(initial_odds[:-1])
    for row in blocks:
        row *= (1 + coupling_factor * prev_odds) / (1 + prev_odds)
        prev_odds = row
    return blocks.T.ravel()[: len(odds)]


def fit(
    features: np.ndarray,
    tokens: np.ndarray,
    tags: np.ndarray,
    bounds: np.ndarray,
    penalty: float,
    iterations: int,
) -> Weights:
    """Maximise the likelihood of ``tags`` under an L2 penalty. ``features[token]`` holds a token's feature indices."""
    n_features = features.max(initial=-1) + 1
    # The bias is not regularised, so it absorbs the class imbalance instead of the weights of known words.
    penalties = np.append(np.full(n_features, penalty), [0, penalty])
    padded_tags = np.insert(tags, bounds, False)
    positive_pairs = (padded_tags[1:] & padded_tags[:-1]).sum()

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, coupling = np.minimum(params[n_features:], _MAX_SCORE)
        scores = np.minimum(params[features].sum(axis=1) + bias, _MAX_SCORE)[tokens]
        marginals = forward_backward(scores, bounds, coupling)
        residuals = np.bincount(tokens, marginals.tokens - tags, len(features))
        feature_grad = np.bincount(
            features.ravel(), np.repeat(residuals, features.shape[1]), n_features
        )
        loss = (
            marginals.log_partition
            - scores[tags].sum()
            - coupling * positive_pairs
            + _dot(params, penalties * params) / 2
        )
        return (
            loss,
            np.append(feature_grad, [residuals.sum(), marginals.pairs - positive_pairs])
            + penalties * params,
        )

    initial_params = np.append(
        np.zeros(n_features), [math.log((tags.sum() + 1) / (len(tags) + 2)), 0]
    )
    fitted_params = _minimise_lbfgs(loss_and_grad, initial_params, iterations)
    return Weights(fitted_params[:n_features], *fitted_params[n_features:].tolist())


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``loss_fn`` must be strictly convex and return (loss, gradient)."""
    (loss, grad), history = loss_fn(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(_dot(step, direction) / _dot(step, grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (grad / max(math.sqrt(_dot(grad, grad)), 1), grad)
        )
        direction = direction * (
            _dot(step, grad_diff) / max(_dot(grad_diff, grad_diff), 1e-300)
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
            )

        while -_dot(grad, direction) > 1e-9 * (1 + abs(loss)):
            new_loss, new_grad = loss_fn(params + direction)
            if new_loss <= loss + 1e-4 * _dot(grad, direction):
                break
            direction = direction / 2
        else:
            return params
        history.append((direction, new_grad - grad))
        params = params + direction
        loss = new_loss
        grad = new_grad
    return params


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads stall under CPU contention."""
    return float(np.einsum("i,i", a, b))
