"""Estimate the endorsement effect with random intercepts for candidates and municipalities.

The pooled model treats millions of ballots as independent evidence, although only a few candidates
are endorsed. A random intercept per candidate makes those few the effective sample size.

The fit uses penalised quasi-likelihood (Schall, 1991) and alternates between two steps. A Spark
pass solves each municipality's intercept on the executors and returns the expected votes per ballot
slot. The fixed and candidate effects are then solved over the slots, roughly one per row of the
candidate overview. No per-municipality data is collected to the driver.
"""

import math
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyard.functions.names import NAME_PARTS
from tallyard.model.fitting import fit_in_memory, fit_model
from tallyard.model.frame import PREDICTORS, ModelFrame
from tallyard.model.newton import sigmoid
from tallyard.model.variants import filter_parties_with_votes
from tallyard.operators.summaries import tree_aggregate
from tallyard.operators.tables import create_local_dataframe
from tallyard.scratch import materialize

MAX_PASSES = 30
# The fit has converged when the effect and both standard deviations change by less than this.
TOLERANCE = 1e-4

_MAX_ITERATIONS = 500
_FIRST_VARIANCE, _LEAST_VARIANCE = 0.1, 1e-10
_RESULT_SCHEMA = (
    "effect double, std_error double, odds_ratio double, odds_ratio_low double, "
    "odds_ratio_high double, candidate_sd double, municipality_sd double, n_candidates bigint, "
    "n_municipalities bigint, pooled_effect double, pooled_error double, converged boolean"
)


def estimate_multilevel_effect(frame: ModelFrame) -> DataFrame:
    """Return one row with the effect, its 95% CI, both random-effect SDs and the pooled effect.

    Candidates are identified by party and name, or by party and position if the name is unknown.
    The standard error is conditional on the variances and the municipal intercepts.
    """
    name_cols = [coalesce(part, lit("")) for part in NAME_PARTS]
    fallback_key = when(isnull("first_name"), col("candidate_nr"))
    cells = (
        frame.cells(gemeente_id=col("gemeente_id"))
        .withColumn("person", xxhash64("party", *name_cols, fallback_key))
        .withColumn("slot", xxhash64("person", *PREDICTORS))
    )

    sums = [
        F.sum(name).alias(name) for name in ("frame_rows", "n_rows", "votes", "trials")
    ]
    national_df = materialize(
        cells.groupBy("slot", "person", *PREDICTORS).agg(*sums), "slots"
    )
    pooled_model = fit_model(national_df)
    slots = filter_parties_with_votes(
        national_df.where("n_rows > 0").toArrow().to_pandas()
    ).sort_values("slot")
    is_included = (col("n_rows") > 0) & col("party").isin(
        slots["party"].unique().tolist()
    )
    municipalities = materialize(
        cells.where(is_included)
        .groupBy("gemeente_id")
        .agg(collect_list(struct("slot", "votes", "trials")).alias("cells"))
        .select("cells"),
        "municipalities",
    )

    initial_model = fit_in_memory(slots, pooled_model.design.knots)
    is_estimable = np.isfinite(initial_model.fit.estimates)
    level = _CandidateLevel(
        terms=initial_model.design.matrix(slots)[:, is_estimable],
        person=np.unique(slots["person"], return_inverse=True)[1],
        votes=slots["votes"].to_numpy(float),
        trials=slots["trials"].to_numpy(float),
        fixed=initial_model.fit.estimates[is_estimable],
    )
    variance, n_municipalities, converged = _fit_alternating(
        level, municipalities, slots["slot"].values
    )

    effect = level.fixed[-1]
    std_error = math.sqrt(level.covariance[-1, -1])
    margin = NormalDist().inv_cdf(0.975) * std_error
    odds_ratios = np.exp([effect, effect - margin, effect + margin])
    std_devs = np.sqrt([level.variance, variance])
    group_counts = len(level.popularity), n_municipalities
    row = (
        effect,
        std_error,
        *odds_ratios,
        *std_devs,
        *group_counts,
        *pooled_model.effect(),
        converged,
    )
    return create_local_dataframe(cells.sparkSession, [row], _RESULT_SCHEMA)


@dataclass
class _CandidateLevel:
    """Fixed effects (flag last) and candidate random intercepts, fitted on national slot totals."""

    terms: np.ndarray
    person: np.ndarray
    votes: np.ndarray
    trials: np.ndarray
    fixed: np.ndarray

    def __post_init__(self) -> None:
        self.popularity = np.zeros(self.person.max() + 1)
        self.variance = _FIRST_VARIANCE
        self.covariance = np.empty((0, 0))

    def log_odds(self) -> np.ndarray:
        """Return each slot's log-odds in an average municipality."""
        return self.terms @ self.fixed + self.popularity[self.person]

    def solve(self, offset: np.ndarray | float) -> None:
        """Fit the effects, with the municipal intercepts summarised as a per-slot `offset`."""
        for _ in range(_MAX_ITERATIONS):
            if self._step(offset) < TOLERANCE / 100:
                return

    def _step(self, offset: np.ndarray | float) -> float:
        """Take one Newton step, eliminating the diagonal candidate block, and return its size."""
        share = sigmoid(self.log_odds() + offset)
        residual = self.votes - self.trials * share
        weight = self.trials * share * (1 - share)
        precision = np.bincount(self.person, weight) + 1 / self.variance
        candidate_score = (
            np.bincount(self.person, residual) - self.popularity / self.variance
        )
        cross = np.column_stack(
            [np.bincount(self.person, term * weight) for term in self.terms.T]
        )
        scaled_cross = cross / precision[:, None]

        self.covariance = np.linalg.inv(
            (self.terms.T * weight) @ self.terms - cross.T @ scaled_cross
        )
        fixed_step = self.covariance @ (
            self.terms.T @ residual - scaled_cross.T @ candidate_score
        )
        candidate_step = candidate_score / precision - scaled_cross @ fixed_step
        step_size = np.abs(self.terms @ fixed_step + candidate_step[self.person]).max()
        self.fixed = self.fixed + fixed_step / max(step_size, 1)
        self.popularity = self.popularity + candidate_step / max(step_size, 1)

        posterior_variance = 1 / precision + (
            (scaled_cross @ self.covariance) * scaled_cross
        ).sum(axis=1)
        prev_variance = self.variance
        self.variance = _estimate_variance(
            self.popularity @ self.popularity,
            np.sum(1 - posterior_variance / prev_variance),
        )
        return max(
            step_size,
            np.abs(candidate_step).max(),
            abs(self.variance**0.5 - prev_variance**0.5),
        )


def _fit_alternating(
    level: _CandidateLevel, municipalities: DataFrame, slot_ids: np.ndarray
) -> tuple[float, int, bool]:
    """Fit the two levels alternately; return (municipal variance, municipality count, converged)."""
    variance = _FIRST_VARIANCE
    previous = np.full(3, np.inf)
    level.solve(0.0)
    for _ in range(MAX_PASSES):
        solve_batch = partial(
            _solve_municipal_intercepts, slot_ids, level.log_odds(), variance
        )
        count, total, sum_squares, dof, *expected = tree_aggregate(
            municipalities, solve_batch, np.add
        )
        # Absorb the mean municipal intercept into the fixed intercept.
        level.fixed[0] += total / count
        variance = _estimate_variance(
            sum_squares - total**2 / count, dof * (count - 1) / count
        )
        level.solve(np.log(expected / (level.trials - expected)) - level.log_odds())

        current = np.array(
            [level.fixed[-1], math.sqrt(level.variance), math.sqrt(variance)]
        )
        if np.abs(current - previous).max() < TOLERANCE:
            return variance, int(count), True
        previous = current
    return variance, int(count), False


def _solve_municipal_intercepts(
    slot_ids: np.ndarray, log_odds: np.ndarray, variance: float, batch: pa.RecordBatch
) -> np.ndarray:
    """Solve the random intercepts for a batch of municipalities.

    Returns their count, sum, sum of squares and degrees of freedom, followed by the expected votes
    per slot given those intercepts.
    """
    municipality_idx = batch["cells"].value_parent_indices().to_numpy()
    slot, votes, trials = (
        field.to_numpy() for field in batch["cells"].flatten().flatten()
    )
    slot = np.searchsorted(slot_ids, slot)
    intercepts = np.zeros(batch.num_rows)
    for _ in range(_MAX_ITERATIONS):
        share = sigmoid(log_odds[slot] + intercepts[municipality_idx])
        information = np.bincount(municipality_idx, trials * share * (1 - share))
        precision = information + 1 / variance
        step = (
            np.bincount(municipality_idx, votes - trials * share)
            - intercepts / variance
        ) / precision
        if np.abs(step).max() < 1e-9:
            break
        intercepts += np.clip(step, -1, 1)
    moments = [np.sum(intercepts**power) for power in range(3)]
    expected = np.bincount(slot, trials * share, len(slot_ids))
    return np.array([*moments, np.sum(information / precision), *expected])


def _estimate_variance(sum_squares: float, dof: float) -> float:
    return max(sum_squares / dof, _LEAST_VARIANCE) if dof > 0 else _LEAST_VARIANCE
