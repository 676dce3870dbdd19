"""Weak supervision: learn from noisy labeler votes without ground truth.

Both models are fitted on aggregated counts: one row per observed combination of votes and features,
however many candidates share it. Votes are +1 (positive), -1 (negative) or 0 (abstain).
"""

from __future__ import annotations

import numpy as np

# Weight of a labeler's prior reliability, as a pseudo-count of votes.
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.5, 0.99)
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 200


def log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each row is positive, assuming independent labeler
    errors and a uniform class prior."""
    return _sigmoid(votes @ log_odds(reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, by expectation-maximization (Dawid
    and Skene, 1979). A labeler that never overlaps with another keeps its value from ``priors``.
    """
    reliabilities = priors
    total_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    for _ in range(_MAX_ITERATIONS):
        posteriors = compute_posteriors(votes, reliabilities)[:, None]
        expected_correct = (
            counts @ ((votes > 0) * posteriors + (votes < 0) * (1 - posteriors))
            + _PRIOR_VOTES * priors
        )
        previous = reliabilities
        reliabilities = np.clip(expected_correct / total_votes, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, anchor: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights on soft targets, with L2 regularization towards ``anchor``.

    Each step uses the inverse of an upper bound on the Hessian, so it cannot overshoot.
    """
    inv_hessian_bound = np.linalg.inv(
        (features.T * counts) @ features / 4 + np.eye(len(anchor))
    )
    weights = anchor
    for _ in range(_MAX_ITERATIONS):
        errors = counts * (_sigmoid(features @ weights) - targets)
        step = inv_hessian_bound @ (features.T @ errors + weights - anchor)
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(score / 2)) / 2
