"""A logistic additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker 2013).

Features are binned. Each term (a feature or feature pair) is a lookup table over its bins, and a row's
log-odds are the sum of one entry per table. The tables are sums of shallow trees fitted by cyclic boosting.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Every ``validation_stride``-th row is held out for early stopping."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    rounds: int = 300
    patience: int = 15
    rate: float = 0.05
    ridge: float = 2.0
    validation_stride: int = 5


@dataclass
class Term:
    """Per-bin log-odds contributions of a feature or feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index in the flattened lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: an intercept and per-term lookup tables, a few kilobytes in total."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's log-odds: the intercept plus all term contributions."""
        return sum(
            (term.table.ravel()[term.cells(rows)] for term in self.terms),
            np.full(len(rows), self.intercept),
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's predicted probability of label 1."""
        return _sigmoid(self.log_odds(rows))


def fit(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Labels must be in [0, 1]. With too few rows for validation, the model predicts the smoothed label mean.
    """
    model = AdditiveModel(float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))))
    if len(labels) < config.validation_stride:
        return model
    features = range(rows.shape[1])
    model = _boost(
        model,
        [_init_term(rows, (feature,), config.bins) for feature in features],
        rows,
        labels,
        config,
    )

    probs = model.predict(rows)
    pair_terms = [
        _init_term(rows, pair, config.pair_bins) for pair in combinations(features, 2)
    ]
    pair_terms.sort(
        key=lambda term: -_interaction_gain(
            _sum_gradients_and_hessians(term, term.cells(rows), labels, probs),
            config.ridge,
        )
    )
    return _boost(model, pair_terms[: config.pairs], rows, labels, config)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _init_term(rows: np.ndarray, features: tuple[int, ...], num_bins: int) -> Term:
    edges = tuple(
        _compute_bin_edges(rows[:, feature], num_bins) for feature in features
    )
    return Term(
        features, edges, np.zeros([len(feature_edges) + 1 for feature_edges in edges])
    )


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place a bin edge at the midpoint of each quantile range's widest gap, so edges fall between clusters."""
    sorted_values = np.sort(values)
    gaps = np.diff(sorted_values)
    quantile_ranges = np.array_split(np.arange(len(gaps)), min(num_bins - 1, len(gaps)))
    widest_idx = np.array(
        [indices[gaps[indices].argmax()] for indices in quantile_ranges]
    )
    widest_idx = widest_idx[gaps[widest_idx] > 0]
    return sorted_values[widest_idx] + gaps[widest_idx] / 2


def _boost(
    base_model: AdditiveModel,
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig,
) -> AdditiveModel:
    """Add a shallow tree to each term per round and return the model with the lowest validation loss."""
    is_validation = np.arange(len(labels)) % config.validation_stride == 0
    order = np.argsort(is_validation, kind="stable")
    num_train = np.count_nonzero(~is_validation)
    rows, labels = rows[order], labels[order]
    cells_by_term = [term.cells(rows) for term in terms]
    log_odds = base_model.log_odds(rows)
    best_loss, best_round, best_terms = np.inf, 0, ()
    for round_idx in range(config.rounds):
        loss = np.mean(
            np.logaddexp(0, log_odds[num_train:])
            - labels[num_train:] * log_odds[num_train:]
        )
        if loss < best_loss:
            best_loss, best_round = loss, round_idx
            best_terms = tuple(
                Term(term.features, term.edges, term.table.copy()) for term in terms
            )
        elif round_idx - best_round >= config.patience:
            break
        for term, cells in zip(terms, cells_by_term):
            histogram = _sum_gradients_and_hessians(
                term,
                cells[:num_train],
                labels[:num_train],
                _sigmoid(log_odds[:num_train]),
            )
            step = config.rate * _tree(histogram, config.ridge, depth=2)
            term.table += step
            log_odds += step.ravel()[cells]
    return AdditiveModel(base_model.intercept, base_model.terms + best_terms)


def _sum_gradients_and_hessians(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Return per-cell sums of negative gradients and Hessians, stacked along the first axis."""
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _gain(histogram: np.ndarray, ridge: float) -> np.ndarray:
    return histogram[0] ** 2 / (histogram[1] + ridge)


def _tree(histogram: np.ndarray, ridge: float, depth: int) -> np.ndarray:
    """Fit a greedy regression tree to a gradient histogram and return the Newton step for each cell."""
    total = histogram.reshape(2, -1).sum(axis=1)
    best_gain, best_split = _gain(total, ridge), None
    for axis in range(1, histogram.ndim if depth else 0):
        bin_sums = (
            np.moveaxis(histogram, axis, 1)
            .reshape(2, histogram.shape[axis], -1)
            .sum(axis=2)
        )
        left_sums = bin_sums.cumsum(axis=1)[:, :-1]
        gains = _gain(left_sums, ridge) + _gain(total[:, None] - left_sums, ridge)
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = (axis, int(gains.argmax()) + 1)
    if best_split is None:
        return np.full(histogram.shape[1:], total[0] / (total[1] + ridge))
    axis, split_idx = best_split
    return np.concatenate(
        [
            _tree(child, ridge, depth - 1)
            for child in np.split(histogram, [split_idx], axis)
        ],
        axis - 1,
    )


def _interaction_gain(histogram: np.ndarray, ridge: float) -> float:
    """Score an interaction by the best gain from one split on each of its two features."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    return float(sum(_gain(quadrant, ridge) for quadrant in quadrants).max())
