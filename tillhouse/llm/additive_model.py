"""A generalised additive classifier with pairwise interactions.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions" (2013). Cyclic boosting fits a shallow tree to one feature at a time, so each
feature's trees sum to a lookup table over its bins. The feature pairs that best explain the
residuals are then boosted the same way, producing one two-dimensional table per pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_NUM_BINS = 64
_BINS_PER_PAIR_CELL = 4
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``prior`` holds the pseudocounts for labels 0 and 1."""

    cycles: int = 60
    n_pairs: int = 8
    pair_cycles: int = 30
    learning_rate: float = 0.1
    prior: tuple[float, float] = (1.0, 3.0)


@dataclass(frozen=True)
class AdditiveModel:
    """Models the log odds of label 1 as ``intercept`` plus one entry from each of ``tables``.

    Each table is keyed by its one or two feature indices. ``edges`` holds each feature's bin edges.
    """

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(_get_cell_indices(bins, term))
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to a feature matrix and binary labels. Empty input yields the prior."""
    edges = [_compute_bin_edges(values) for values in features.T]
    bins = _bin_features(features, edges)
    n_negative, n_positive = np.bincount(labels, minlength=2) + config.prior
    intercept = float(np.log(n_positive / n_negative))
    log_odds = np.full(len(labels), intercept)

    def boost(
        terms: list[tuple[int, ...]], cycles: int
    ) -> dict[tuple[int, ...], np.ndarray]:
        cell_indices = {term: _get_cell_indices(bins, term) for term in terms}
        tables = {term: np.zeros(_get_term_shape(term)) for term in terms}
        for term in terms * cycles:
            step, _ = _fit_shallow_tree(
                _build_gradient_histogram(cell_indices[term], term, labels, log_odds)
            )
            tables[term] += config.learning_rate * step
            log_odds[:] += config.learning_rate * step.take(cell_indices[term])
        return tables

    def score_interaction(pair: tuple[int, ...]) -> float:
        return _fit_shallow_tree(
            _build_gradient_histogram(
                _get_cell_indices(bins, pair), pair, labels, log_odds
            )
        )[1]

    main_effects = boost([(feature,) for feature in range(len(edges))], config.cycles)
    ranked_pairs = sorted(
        combinations(range(len(edges)), 2), key=score_interaction, reverse=True
    )
    interactions = boost(ranked_pairs[: config.n_pairs], config.pair_cycles)
    return AdditiveModel(edges, intercept, main_effects | interactions)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return approximate quantile bin edges, each the midpoint of two observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_ranks = np.arange(1, _NUM_BINS) * len(values) / _NUM_BINS
    lower_idx = np.minimum(
        np.searchsorted(np.cumsum(counts), quantile_ranks), len(distinct) - 2
    )
    lower_idx = np.unique(lower_idx[lower_idx >= 0])
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, values)
        for bin_edges, values in zip(edges, features.T, strict=True)
    ]


def _get_term_shape(term: tuple[int, ...]) -> tuple[int, ...]:
    return (_NUM_BINS,) if len(term) == 1 else (_NUM_BINS // _BINS_PER_PAIR_CELL,) * 2


def _get_cell_indices(bins: list[np.ndarray], term: tuple[int, ...]) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    shape = _get_term_shape(term)
    return np.ravel_multi_index(
        [bins[feature] * shape[0] // _NUM_BINS for feature in term], shape
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _build_gradient_histogram(
    cell_indices: np.ndarray,
    term: tuple[int, ...],
    labels: np.ndarray,
    log_odds: np.ndarray,
) -> np.ndarray:
    """Sum the log loss's negative gradient and Hessian per cell, stacked on the last axis."""
    predicted = _sigmoid(log_odds)
    derivatives = (labels - predicted, predicted * (1 - predicted))
    sums = [
        np.bincount(cell_indices, weights, np.prod(_get_term_shape(term)))
        for weights in derivatives
    ]
    return np.stack(sums, axis=-1).reshape(*_get_term_shape(term), 2)


def _fit_shallow_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a depth-two tree and return its per-cell Newton step and its gain."""
    if histogram.ndim == 2:
        split = int(_compute_split_gains(histogram).argmax())
        (left, left_gain), (right, right_gain) = _fit_stump(
            histogram[:split]
        ), _fit_stump(histogram[split:])
        return np.concatenate([left, right]), left_gain + right_gain
    row_step, row_gain = _fit_row_first_tree(histogram)
    col_step, col_gain = _fit_row_first_tree(histogram.swapaxes(0, 1))
    return (row_step, row_gain) if row_gain >= col_gain else (col_step.T, col_gain)


def _fit_row_first_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Split on rows, then split each child on columns, optimising all three splits jointly."""
    prefix_sums = _compute_prefix_sums(histogram)
    suffix_sums = prefix_sums[-1] - prefix_sums
    gains = sum(
        _compute_split_gains(child.swapaxes(0, 1)).max(axis=0)
        for child in (prefix_sums, suffix_sums)
    )
    split = int(gains.argmax())
    steps = [_fit_stump(prefix_sums[split])[0], _fit_stump(suffix_sums[split])[0]]
    return np.repeat(steps, [split, len(histogram) - split], axis=0), gains[split]


def _fit_stump(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    gains = _compute_split_gains(histogram)
    split = int(gains.argmax())
    gradient, hessian = np.transpose(
        [histogram[:split].sum(axis=0), histogram[split:].sum(axis=0)]
    )
    return (
        np.repeat(gradient / (hessian + _L2_PENALTY), [split, len(histogram) - split]),
        gains[split],
    )


def _compute_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain at every split point on the first axis, including both endpoints."""
    prefix_sums = _compute_prefix_sums(histogram)
    child_sums = np.stack([prefix_sums, prefix_sums[-1] - prefix_sums])
    return (child_sums[..., 0] ** 2 / (child_sums[..., 1] + _L2_PENALTY)).sum(axis=0)


def _compute_prefix_sums(histogram: np.ndarray) -> np.ndarray:
    return np.insert(histogram, 0, 0, axis=0).cumsum(axis=0)
