"""Maximum likelihood for the binomial logit model, by Newton's method on mergeable summaries.

Spark ML fits one model per job and reports no covariance matrix. The bootstrap and the regional
fits need hundreds of small models in one job, and clustered errors need that matrix.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_STEP_TOLERANCE = 0.01
# Stop iterating when a step's predicted deviance reduction falls below this threshold.
_DEVIANCE_TOLERANCE = 1e-8
# Unit-norm columns are treated as linearly dependent if a singular value is below this threshold.
_RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Linearised:
    """The log-likelihood at given coefficients and the least-squares problem for the next step.

    `factor` is the R factor of a QR decomposition of the weighted terms and residuals. Its size
    depends only on the number of terms.
    """

    log_likelihood: float
    factor: np.ndarray

    def merge(self, other: "Linearised") -> "Linearised":
        """Return the combined summary of both sets of cells."""
        factor = np.linalg.qr(np.vstack([self.factor, other.factor]), mode="r")
        return Linearised(self.log_likelihood + other.log_likelihood, factor)


@dataclass(frozen=True)
class FitResult:
    """Coefficient estimates and their covariance, with NaN for terms collinear with earlier ones.

    `is_proper` indicates whether the likelihood has a unique, finite maximum. The log-likelihood
    omits the binomial coefficients. `unsettled` holds the indices of the estimates that had not
    converged when iteration stopped, such as those diverging to infinity.
    """

    estimates: np.ndarray
    covariance: np.ndarray
    log_likelihood: float
    is_proper: bool
    unsettled: tuple[int, ...] = ()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def log_likelihood(
    log_odds: np.ndarray, votes: np.ndarray, trials: np.ndarray
) -> float:
    """Return the binomial log-likelihood without its constant term."""
    return float(np.sum(votes * log_odds - trials * np.logaddexp(0, log_odds)))


def linearise(
    terms: np.ndarray,
    votes: np.ndarray,
    trials: np.ndarray,
    estimates: np.ndarray | None,
) -> Linearised:
    """Linearise the model at `estimates`, or if None, initialise from smoothed observed shares."""
    if estimates is None:
        log_odds = np.log((votes + 0.5) / (trials - votes + 0.5))
    else:
        log_odds = terms @ estimates
    expected = trials * sigmoid(log_odds)
    sqrt_weight = np.sqrt(np.maximum(expected * sigmoid(-log_odds), 1e-200))
    target = (
        log_odds * sqrt_weight
        if estimates is None
        else (votes - expected) / sqrt_weight
    )
    factor = np.linalg.qr(
        np.column_stack([terms * sqrt_weight[:, None], target]), mode="r"
    )
    return Linearised(log_likelihood(log_odds, votes, trials), factor)


def maximise_likelihood(
    linearise_fn: Callable[[np.ndarray | None], Linearised],
) -> FitResult:
    """Fit the model, given a function that linearises it over all cells at any coefficients."""
    initial_factor = linearise_fn(None).factor
    is_independent = _find_independent_columns(initial_factor[:, :-1])
    estimates, _, _ = _solve_newton_step(initial_factor, is_independent)
    current = linearise_fn(estimates)
    step, gain, r_inverse = _solve_newton_step(current.factor, is_independent)
    converged = False
    for _ in range(_MAX_ITERATIONS):
        proposed = linearise_fn(estimates + step)
        if proposed.log_likelihood < current.log_likelihood * (1 + 1e-12):
            step = step / 2
            continue
        estimates = estimates + step
        current = proposed
        should_stop = gain < _DEVIANCE_TOLERANCE
        step, gain, r_inverse = _solve_newton_step(current.factor, is_independent)
        if should_stop:
            # If the maximum is at infinity, the deviance gain tends to zero but the step does not.
            converged = np.linalg.norm(initial_factor[:, :-1] @ step) < _STEP_TOLERANCE
            break

    covariance = np.full((len(is_independent), len(is_independent)), np.nan)
    covariance[np.ix_(is_independent, is_independent)] = r_inverse @ r_inverse.T
    is_proper = bool(converged and is_independent.all())
    unconverged = tuple(np.flatnonzero(np.abs(step) > _STEP_TOLERANCE).tolist())
    estimates = np.where(is_independent, estimates, np.nan)
    return FitResult(
        estimates, covariance, current.log_likelihood, is_proper, unconverged
    )


def _solve_newton_step(
    factor: np.ndarray, is_independent: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the Newton step, its predicted deviance reduction and a covariance square root."""
    rank = is_independent.sum()
    r_factor = np.linalg.qr(factor[:, [*is_independent, True]], mode="r")[:rank]
    r_inverse = np.linalg.inv(r_factor[:, :-1])
    projected = r_factor[:, -1]
    step = np.zeros(len(is_independent))
    step[is_independent] = r_inverse @ projected
    return step, float(projected @ projected), r_inverse


def _find_independent_columns(matrix: np.ndarray) -> np.ndarray:
    """Return a mask of the columns that are linearly independent of the preceding columns."""
    normalised = matrix / np.maximum(np.linalg.norm(matrix, axis=0), 1e-300)
    n_cols = normalised.shape[1]
    if np.linalg.matrix_rank(normalised, _RANK_TOLERANCE) == n_cols:
        return np.ones(n_cols, bool)
    ranks = [
        np.linalg.matrix_rank(normalised[:, : end + 1], _RANK_TOLERANCE)
        for end in range(n_cols)
    ]
    return np.diff([0, *ranks]) > 0
