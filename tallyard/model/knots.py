"""Knots and basis features for the spline of list position.

The spline functions take pre-aggregated input: `candidate_nr` with its row count in `frame_rows`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    lit,
    percentile,
    posexplode,
    transform,
)

from tallyard.functions.spline import natural_spline_basis
from tallyard.scratch import materialize
from tallyard.warehouse.main_view import CANDIDATE_KEY, Lookups
from tallyard.warehouse.tables import Tables

# The degrees of freedom of the spline.
SPLINE_DF = 5


def count_rows_per_slot(tables: Tables) -> DataFrame:
    """Count the rows of `main` per slot, for callers that do not need the full model frame."""
    lookups = Lookups.of(tables, columns=[]).stored()
    counts = (
        lookups.by_place(tables["vote"])
        .groupBy(*CANDIDATE_KEY)
        .agg(count("*").alias("frame_rows"))
    )
    return materialize(lookups.by_slot(counts), "positions")


def compute_distinct_knots(
    counts: DataFrame, dof: int = SPLINE_DF
) -> tuple[float, ...]:
    """Compute the distinct spline knots from all rows, including those excluded from the fit."""
    return tuple(sorted(set(counts.agg(_position_quantiles(dof)).first()[0] or ())))


def build_knot_table(counts: DataFrame, dof: int = SPLINE_DF) -> DataFrame:
    """Return the `knot` at each `percent` quantile of list position, keeping duplicate knots."""
    percents = lit([100 * step // dof for step in range(dof + 1)])
    return (
        counts.agg(_position_quantiles(dof).alias("knots"))
        .select(posexplode(percents).alias("step", "percent"), "knots")
        .select("percent", get("knots", col("step")).alias("knot"))
    )


def build_basis_table(counts: DataFrame, dof: int = SPLINE_DF) -> DataFrame:
    """Return the value of each spline basis feature at each list position."""
    features = natural_spline_basis(
        col("candidate_nr"), compute_distinct_knots(counts, dof)
    )
    return (
        counts.select("candidate_nr")
        .dropna()
        .distinct()
        .select("candidate_nr", posexplode(array(*features).cast("array<double>")))
        .selectExpr("candidate_nr", "pos + 1 AS feature_nr", "col AS value")
    )


def _position_quantiles(dof: int) -> Column:
    """Return exact, evenly spaced quantiles of list position, from minimum to maximum."""
    levels = [step / dof for step in range(dof + 1)]
    quantiles = percentile("candidate_nr", levels, col("frame_rows"))
    # Quantiles are multiples of 1/dof. Round to those so floating-point error can't split equal knots.
    return transform(quantiles, lambda quantile: F.round(quantile * dof) / dof)
