"""Fit, report on, save and apply the vote share model."""

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, try_divide

from tallyard.functions.binomial import inverse_logit, saturated_log_likelihood
from tallyard.functions.names import NAME_PARTS
from tallyard.model import newton
from tallyard.model.design import ModelDesign
from tallyard.model.frame import PREDICTORS, ModelFrame
from tallyard.model.knots import compute_distinct_knots
from tallyard.operators.summaries import tree_aggregate
from tallyard.operators.tables import create_local_dataframe
from tallyard.scratch import materialize
from tallyard.sources.store import TableStore

# Maximum number of cells to fit on the driver. Above this, each Newton step runs as a Spark job.
MAX_LOCAL_CELLS = 100_000

_COEFFICIENTS_SCHEMA = (
    "term string, estimate double, std_error double, z_value double, p_value double, "
    "odds_ratio double"
)
_SAVED_MODEL_SCHEMA = (
    "parties array<string>, knots array<double>, flags array<string>, estimates array<double>, "
    "covariance array<array<double>>, log_likelihood double, is_proper boolean"
)


class NotEstimableError(ValueError):
    """The endorsement effect cannot be separated from the model's other terms."""


class UnsettledEstimateWarning(UserWarning):
    """A flag did not converge; its estimate and standard error are from the last iteration."""


@dataclass(frozen=True)
class Model:
    """A fitted model, with everything needed for reporting and scoring."""

    design: ModelDesign
    fit: newton.FitResult

    def effect(self, term: str = "endorsed") -> tuple[float, float]:
        """Return a term's estimate on the log-odds scale and its standard error."""
        index = self.design.terms.index(term)
        return float(self.fit.estimates[index]), math.sqrt(
            self.fit.covariance[index, index]
        )

    def fitted_share(self) -> Column:
        """Return the predicted probability that a voter at a row's station picks its candidate."""
        return inverse_logit(self.design.weighted_sum(self.fit.estimates))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each term with its estimate, standard error, Wald test and odds ratio."""
        estimates = self.fit.estimates
        std_errors = np.sqrt(np.diag(self.fit.covariance))
        z_values = estimates / std_errors
        p_values = [math.erfc(abs(z) / math.sqrt(2)) for z in z_values]
        with np.errstate(over="ignore"):
            rows = zip(
                self.design.terms,
                estimates,
                std_errors,
                z_values,
                p_values,
                np.exp(estimates),
            )
        return create_local_dataframe(spark, rows, _COEFFICIENTS_SCHEMA)

    def statistics(self, cells: DataFrame) -> DataFrame:
        """Compute row-level deviance, degrees of freedom and AIC from cells with likelihood sums."""
        n_coefficients = int(np.isfinite(self.fit.estimates).sum())
        fitted_loglik = self.fit.log_likelihood
        null_loglik = saturated_log_likelihood(F.sum("trials"), F.sum("votes"))
        return cells.agg(
            F.sum("n_rows").alias("n_rows"),
            (2 * (F.sum("saturated") - null_loglik)).alias("null_deviance"),
            (2 * (F.sum("saturated") - fitted_loglik)).alias("deviance"),
            (F.sum("n_rows") - 1).alias("df_null"),
            (F.sum("n_rows") - n_coefficients).alias("df_residual"),
            (2 * n_coefficients - 2 * (F.sum("ways") + fitted_loglik)).alias("aic"),
        )

    def save(
        self,
        spark: SparkSession,
        location: str,
        reports: Mapping[str, DataFrame] | None = None,
    ) -> TableStore:
        """Write the `model` and `coefficients` tables, along with any additional reports."""
        design, fit = self.design, self.fit
        fit_values = fit.estimates.tolist(), fit.covariance.tolist(), fit.log_likelihood
        row = (design.parties, design.knots, design.flags, *fit_values, fit.is_proper)
        tables = {
            "model": create_local_dataframe(spark, [row], _SAVED_MODEL_SCHEMA),
            "coefficients": self.coefficients(spark).coalesce(1),
        }
        store = TableStore(spark, location)
        store.commit(replace={**tables, **(reports or {})})
        return store

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Model":
        """Load a saved model."""
        row = TableStore(spark, location).read("model").first()
        design = ModelDesign(tuple(row.parties), tuple(row.knots), tuple(row.flags))
        estimates = np.array(row.estimates, float)
        covariance = np.array(row.covariance, float)
        return cls(
            design,
            newton.FitResult(estimates, covariance, row.log_likelihood, row.is_proper),
        )


def aggregate_cells(cells: DataFrame, *keys: str) -> DataFrame:
    """Sum the cells that contain model rows, grouped by `keys`."""
    sum_cols = [
        name
        for name in ("n_rows", "votes", "trials", "saturated")
        if name in cells.columns
    ]
    return (
        cells.where("n_rows > 0")
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )


def fit_model(
    cells: DataFrame,
    knots: tuple[float, ...] | None = None,
    flags: tuple[str, ...] = ("endorsed",),
    max_local_cells: int = MAX_LOCAL_CELLS,
) -> Model:
    """Regress vote share on party, list position and `flags`, weighting rows by station total.

    Raises NotEstimableError if `endorsed` is constant or collinear with party and position, and
    warns if a flag's estimate does not converge. A party with no votes triggers neither.
    """
    knots = compute_distinct_knots(cells) if knots is None else knots
    aggregated_df = aggregate_cells(cells, "party", "candidate_nr", *flags)
    local_cells = aggregated_df.limit(max_local_cells + 1).toArrow().to_pandas()
    if local_cells.empty:
        raise NotEstimableError(
            "endorsed is constant: there are no rows to fit the model to"
        )
    if len(local_cells) <= max_local_cells:
        model = fit_in_memory(local_cells, knots, flags)
    else:
        model = _fit_distributed(materialize(aggregated_df, "cells"), knots, flags)
    if math.isnan(model.effect()[0]):
        raise NotEstimableError(
            "endorsed is constant, or follows from party and position; "
            "check which candidates the endorsed names match"
        )
    for flag in flags:
        if model.design.terms.index(flag) in model.fit.unsettled:
            message = f"{flag} has no finite estimate; the candidates on one side may have no votes"
            warnings.warn(message, UnsettledEstimateWarning, stacklevel=2)
    return model


def fit_in_memory(
    cells: pd.DataFrame,
    knots: tuple[float, ...],
    flags: tuple[str, ...] = ("endorsed",),
) -> Model:
    """Fit to a non-empty pandas DataFrame of cells, e.g. in a task that fits one of many models."""
    cells = cells.sort_values(["party", "candidate_nr", *flags, "trials", "votes"])
    design = ModelDesign(tuple(cells["party"].unique()), knots, flags)
    return Model(
        design,
        newton.maximise_likelihood(
            partial(newton.linearise, *_to_model_arrays(design, cells))
        ),
    )


def score(frame: ModelFrame, cells: DataFrame, model: Model) -> DataFrame:
    """Return every row of the frame with its predictors, `fitted_share` and `expected_votes`."""
    shares_df = cells.withColumn("fitted_share", model.fitted_share())
    scored_df = frame.rows_with(shares_df, *PREDICTORS, "fitted_share")
    return scored_df.withColumn(
        "expected_votes", col("fitted_share") * col("bureau_votes")
    )


def compute_overperformance(cells: DataFrame, model: Model) -> DataFrame:
    """Return each candidate's actual votes, expected votes and the ratio between them."""
    expected_votes = F.sum(model.fitted_share() * col("trials"))
    return (
        cells.where((col("n_rows") > 0) & isnotnull("first_name"))
        .groupBy("party", *NAME_PARTS, "endorsed")
        .agg(F.sum("votes").alias("votes"), expected_votes.alias("expected_votes"))
        .withColumn("ratio", try_divide("votes", "expected_votes"))
    )


def _fit_distributed(
    cells: DataFrame, knots: tuple[float, ...], flags: tuple[str, ...]
) -> Model:
    design = ModelDesign(
        tuple(sorted(cells.agg(collect_set("party")).first()[0])), knots, flags
    )

    def linearise_at(estimates: np.ndarray | None) -> newton.Linearised:
        return tree_aggregate(
            cells,
            lambda batch: newton.linearise(
                *_to_model_arrays(design, batch.to_pandas()), estimates
            ),
            newton.Linearised.merge,
        )

    return Model(design, newton.maximise_likelihood(linearise_at))


def _to_model_arrays(
    design: ModelDesign, cells: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        design.matrix(cells),
        cells["votes"].to_numpy(float),
        cells["trials"].to_numpy(float),
    )
