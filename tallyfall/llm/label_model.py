"""Weak supervision: train a classifier from the votes of noisy labelers, without ground-truth labels.

Both the label model and the classifier are fitted on a count table with one row per combination of kind, votes
and features. The table summarises the whole corpus, and its size depends only on the number of labelers and features.
"""

from dataclasses import dataclass

import numpy as np

# The prior gives each labeler 75% accuracy, weighted as a pseudo-count of 20 votes.
_PRIOR_RELIABILITY = 0.75
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.55, 0.99)
_MAX_ITERATIONS = 100
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain, and each row's posterior probability of being positive."""

    reliabilities: np.ndarray
    chances: np.ndarray


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation on rows of votes (1 positive, -1 negative, 0 abstain) weighted by ``counts``.

    Assumes that labelers make independent errors and are better than random. The class prior is fixed at 0.5.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        posteriors = _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0) + _PRIOR_VOTES
        reliabilities = np.clip(
            (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / total_votes,
            *_RELIABILITY_RANGE
        )
    return LabelModel(reliabilities, posteriors)


def fit_logistic_regression(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to soft labels by Newton's method with a small L2 penalty, and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (soft_labels - probs)) - _L2_PENALTY * weights
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
