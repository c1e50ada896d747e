"""A generalised additive model with pairwise interactions (GA2M; Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are an intercept plus one lookup table entry per feature and per selected feature pair. Each table
is a sum of shallow trees, fitted by cyclic gradient boosting with a low learning rate so that an effect shared
by several features is not attributed to just one of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

# The feature indices of a model term: one for a main effect, two for an interaction.
Term = tuple[int, ...]

_LEAF_L2_PENALTY = 5.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters."""

    bins: int = 48
    step: float = 0.05
    feature_cycles: int = 60
    pairs: int = 6
    pair_cycles: int = 25


@dataclass
class AdditiveModel:
    """An additive model stored as bin edges per feature and a log-odds lookup table per term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return _sigmoid(self.log_odds(self.bins(features)))

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of every row, as one array per feature."""
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T, strict=True)
        ]

    def log_odds(self, bin_indices: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's log odds: the intercept plus the table entries for its bins."""
        logits = np.full(len(bin_indices[0]), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bin_indices[feature] for feature in term)]
        return logits


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit main effects, then the interactions that best explain the residuals. With no rows, the model predicts 0.5."""
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(
        [_compute_bin_edges(values, config.bins) for values in features.T],
        np.log(base_rate / (1 - base_rate)),
    )
    state = _TrainingState(model, model.bins(features), labels)
    splittable_features = [
        feature for feature, edges in enumerate(model.edges) if len(edges)
    ]
    state.boost(
        [(feature,) for feature in splittable_features],
        config.feature_cycles,
        config.step,
    )
    gains = {
        pair: _fit_interaction_tree(*state.histograms(pair))[0]
        for pair in combinations(splittable_features, 2)
    }
    state.boost(
        sorted(gains, key=gains.get, reverse=True)[: config.pairs],
        config.pair_cycles,
        config.step,
    )
    return model


class _TrainingState:
    """The model being fitted and its current log odds for the training rows."""

    def __init__(
        self, model: AdditiveModel, bin_indices: list[np.ndarray], labels: np.ndarray
    ) -> None:
        self._model = model
        self._bins = bin_indices
        self._labels = labels
        self._log_odds = model.log_odds(bin_indices)

    def boost(
        self, terms: Sequence[Term], num_cycles: int, learning_rate: float
    ) -> None:
        """Add one shallow tree to each term's table per boosting cycle."""
        for term in list(terms) * num_cycles:
            histograms = self.histograms(term)
            update = learning_rate * (
                _fit_univariate_tree(*histograms)
                if len(term) == 1
                else _fit_interaction_tree(*histograms)[1]
            )
            self._model.tables[term] = self._model.tables.get(term, 0) + update
            self._log_odds += update[tuple(self._bins[feature] for feature in term)]

    def histograms(self, term: Term) -> tuple[np.ndarray, np.ndarray]:
        """Return the residuals and log-loss Hessians, summed per cell of the term's table."""
        shape = [len(self._model.edges[feature]) + 1 for feature in term]
        cell_indices = np.ravel_multi_index(
            [self._bins[feature] for feature in term], shape
        )
        probs = _sigmoid(self._log_odds)
        residual = np.bincount(cell_indices, self._labels - probs, np.prod(shape))
        hessian = np.bincount(cell_indices, probs * (1 - probs), np.prod(shape))
        return residual.reshape(shape), hessian.reshape(shape)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return approximate quantile bin edges, each midway between two observed values."""
    unique_values, counts = np.unique(values, return_counts=True)
    quantile_bins = np.cumsum(counts)[:-1] * max_bins // max(len(values), 1)
    splits = (
        np.flatnonzero(np.diff(quantile_bins, prepend=0))
        if len(unique_values) > max_bins
        else np.arange(len(quantile_bins))
    )
    return (unique_values[splits] + unique_values[splits + 1]) / 2


def _fit_univariate_tree(
    residual: np.ndarray, hessian: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a tree by greedily splitting one feature's bins, and return the leaf value for each bin."""
    if depth == 0 or len(residual) == 1:
        return np.full(len(residual), _leaf_value(residual.sum(), hessian.sum()))
    left_residual = np.cumsum(residual)[:-1]
    left_hessian = np.cumsum(hessian)[:-1]
    right_residual = residual.sum() - left_residual
    split = 1 + np.argmax(
        left_residual * _leaf_value(left_residual, left_hessian)
        + right_residual * _leaf_value(right_residual, hessian.sum() - left_hessian)
    )
    children = (slice(None, split), slice(split, None))
    return np.concatenate(
        [
            _fit_univariate_tree(residual[child], hessian[child], depth - 1)
            for child in children
        ]
    )


def _fit_interaction_tree(
    residual: np.ndarray, hessian: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell leaf values of the best tree with one split on each of two features."""
    residual_sums = _quadrant_sums(residual)
    leaf_values = _leaf_value(residual_sums, _quadrant_sums(hessian))
    gains = (residual_sums * leaf_values).sum(axis=0)
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    rows, columns = np.indices(gains.shape)
    return (
        gains[row, column],
        leaf_values[2 * (rows > row) + (columns > column), row, column],
    )


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums for a split after each row and column."""
    top_left = histogram.cumsum(axis=0).cumsum(axis=1)
    top, left = top_left[:, -1:], top_left[-1:, :]
    return np.stack(
        [
            top_left,
            top - top_left,
            left - top_left,
            top_left[-1, -1] - top - left + top_left,
        ]
    )


def _leaf_value(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return residual / (hessian + _LEAF_L2_PENALTY)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
