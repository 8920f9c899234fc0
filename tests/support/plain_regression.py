"""NumPy reference regression, fitted on unaggregated rows with a different spline basis and solver."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd


def cardinal_spline_basis(positions: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Evaluate the natural cubic splines that are 1 at one knot and 0 at the rest, dropping the first."""
    n_knots, spacing = len(knots), np.diff(knots)
    knot_values = np.eye(n_knots)
    lhs = np.eye(n_knots)
    rhs = np.zeros((n_knots, n_knots))
    for i in range(1, n_knots - 1):
        lhs[i, i - 1 : i + 2] = (
            spacing[i - 1] / 6,
            (spacing[i - 1] + spacing[i]) / 3,
            spacing[i] / 6,
        )
        rhs[i, i - 1 : i + 2] = (
            1 / spacing[i - 1],
            -1 / spacing[i - 1] - 1 / spacing[i],
            1 / spacing[i],
        )
    second_derivs = np.linalg.solve(lhs, rhs)
    segment = np.clip(np.searchsorted(knots, positions) - 1, 0, n_knots - 2)
    right = ((positions - knots[segment]) / spacing[segment])[:, None]
    left = 1 - right
    cubic_term = (left**3 - left) * second_derivs[segment] + (
        right**3 - right
    ) * second_derivs[segment + 1]
    linear_term = left * knot_values[segment] + right * knot_values[segment + 1]
    return (linear_term + cubic_term * spacing[segment, None] ** 2 / 6)[:, 1:]


@dataclass
class ReferenceFit:
    rows: pd.DataFrame
    knots: np.ndarray
    flags: tuple[str, ...] = ("endorsed",)

    def __post_init__(self):
        self.parties = sorted(set(self.rows.party))
        x = self.terms(self.rows)
        votes = self.rows.votes.to_numpy(float)
        trials = self.rows.bureau_votes.to_numpy(float)
        share = (votes + 0.5) / (trials + 1)
        for _ in range(40):
            weight = trials * share * (1 - share)
            working_response = (
                np.log(share / (1 - share)) + (votes - trials * share) / weight
            )
            self.covariance = np.linalg.inv((x.T * weight) @ x)
            self.estimates = self.covariance @ ((x.T * weight) @ working_response)
            share, previous_share = 1 / (1 + np.exp(-x @ self.estimates)), share
            if np.allclose(share, previous_share, rtol=1e-11, atol=0):
                break
        self.errors = np.sqrt(np.diag(self.covariance))

    def terms(self, rows: pd.DataFrame) -> np.ndarray:
        party_indicators = [rows.party == party for party in self.parties[1:]]
        spline_basis = cardinal_spline_basis(
            rows.candidate_nr.to_numpy(float), self.knots
        )
        flag_columns = [rows[flag] for flag in self.flags]
        return np.column_stack(
            [np.ones(len(rows)), *party_indicators, spline_basis, *flag_columns]
        ).astype(float)

    def shares(self, rows: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self.terms(rows) @ self.estimates))


def deviance(rows: pd.DataFrame, shares) -> float:
    votes = rows.votes.to_numpy(float)
    trials = rows.bureau_votes.to_numpy(float)
    outcomes = [(votes, trials * shares), (trials - votes, trials * (1 - shares))]
    return float(
        sum(
            2 * observed @ np.log(np.maximum(observed, 1) / expected)
            for observed, expected in outcomes
        )
    )


def binomial_log_pmf(trials: int, count: int, chance: float) -> float:
    log_combinations = (
        math.lgamma(trials + 1)
        - math.lgamma(count + 1)
        - math.lgamma(trials - count + 1)
    )
    return (
        log_combinations
        + count * math.log(chance)
        + (trials - count) * math.log1p(-chance)
    )


def binomial_interval(trials: int, chance: float) -> tuple[int, int]:
    """Return the 2.5% and 97.5% binomial quantiles by summing the PMF from zero."""
    if chance in (0, 1):
        return (int(trials * chance),) * 2
    bounds, cdf = [], 0.0
    for count in range(trials + 1):
        cdf += math.exp(binomial_log_pmf(trials, count, chance))
        while len(bounds) < 2 and cdf >= (0.025, 0.975)[len(bounds)]:
            bounds.append(count)
        if len(bounds) == 2:
            break
    return tuple(bounds)
