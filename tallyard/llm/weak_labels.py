"""Weak supervision: learn from noisy labelers using only the count of each vote pattern."""

import numpy as np

PRIOR_ACCURACY = 0.85
PRIOR_VOTES = 10
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy on its non-abstaining votes by expectation-maximisation.

    `votes` has a row per pattern and a column per labeler: 1 positive, -1 negative, 0 abstain.
    Labeler errors are assumed independent. A pattern with a single vote carries no information
    about accuracy, so a labeler that never overlaps with another keeps the prior accuracy.
    """
    overlapping = np.count_nonzero(votes, axis=1) > 1
    votes = votes[overlapping]
    counts = counts[overlapping]
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        posterior = compute_posterior(votes, accuracies)
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        previous = accuracies
        accuracies = (n_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def compute_posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each pattern's true label is positive, given a uniform prior."""
    return _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def fit_soft_labels(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float = 0.05
) -> np.ndarray:
    """Fit a ridge logistic regression to soft labels by Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + ridge * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        step_size = np.abs(step).max(initial=0)
        weights -= step / max(1, step_size)
        if step_size < 1e-6:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
