"""Model variants: per-region fits, a gender model and cross-validation by municipality.

Variants with multiple fits aggregate the cells for all of them in one pass, then run each fit in
a single task.
"""

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, isnotnull, lit, right, when

from tallyard.model.fitting import Model, fit_in_memory, fit_model, aggregate_cells
from tallyard.model.frame import PREDICTORS, ModelFrame
from tallyard.model.knots import compute_distinct_knots
from tallyard.model.newton import log_likelihood

# Gender codes from the candidate overview that the gender model compares.
WOMAN, MAN = "v", "m"

N_FOLDS = 5
COMPARED_MODELS = {"with_flag": ("endorsed",), "without_flag": ()}


def filter_parties_with_votes(cells: pd.DataFrame) -> pd.DataFrame:
    """Drop the cells of parties with no votes, whose estimates would be infinite."""
    return cells[cells.groupby("party")["votes"].transform("sum") > 0]


def try_fit_model(
    cells: pd.DataFrame,
    knots: tuple[float, ...],
    flags: tuple[str, ...] = ("endorsed",),
) -> Model | None:
    """Return the fitted model, or None if the likelihood has no unique, finite maximum."""
    model = None if cells.empty else fit_in_memory(cells, knots, flags)
    return model if model and model.fit.is_proper else None


def estimate_effect_by_region(cells: DataFrame) -> DataFrame:
    """Estimate the endorsement effect per region with the national knots; null if not estimable."""
    knots = compute_distinct_knots(cells)

    def fit_region(key: tuple, region_cells: pd.DataFrame) -> pd.DataFrame:
        filtered_cells = filter_parties_with_votes(region_cells)
        model = try_fit_model(filtered_cells, knots)
        effect = model.effect() if model else (math.nan, math.nan)
        return pd.DataFrame([(*key, filtered_cells["n_rows"].sum(), *effect)])

    schema = "kieskring_id int, n_rows bigint, effect double, std_error double"
    return (
        aggregate_cells(cells.where(isnotnull("region")), "region", *PREDICTORS)
        .groupBy("region")
        .applyInPandas(fit_region, schema)
        .where(col("n_rows") > 0)
        .withColumn("odds_ratio", exp("effect"))
    )


def estimate_effect_with_gender(cells: DataFrame) -> DataFrame:
    """Estimate the gender and endorsement effects among candidates coded as women or men."""
    gender = col("gender")
    flags = ("woman", "endorsed")
    filtered_cells = cells.where(gender.isin(WOMAN, MAN)).withColumn(
        "woman", gender == WOMAN
    )
    return (
        fit_model(filtered_cells, compute_distinct_knots(cells), flags)
        .coefficients(cells.sparkSession)
        .where(col("term").isin(*flags))
        .select("term", "estimate", "std_error", "odds_ratio")
        .withColumn("n_rows", filtered_cells.agg(F.sum("n_rows")).scalar())
    )


def cross_validate(frame: ModelFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Compute the deviance on held-out municipalities, with and without the endorsement flag.

    Municipalities are assigned to folds by the last digit of their id.
    """
    last_digit = F.ascii(right("gemeente_id", lit(1))) - ord("0")
    assigned_fold = when(last_digit.between(0, 9), last_digit % n_folds).otherwise(0)
    cells = frame.cells(likelihood=True, own_fold=assigned_fold)
    knots = compute_distinct_knots(cells)

    def evaluate_fold(key: tuple, all_cells: pd.DataFrame) -> pd.DataFrame:
        fold, model_name = key
        is_held_out = all_cells["own_fold"] == fold
        train = filter_parties_with_votes(all_cells[~is_held_out])
        test = all_cells[is_held_out & all_cells["party"].isin(train["party"])]
        model = try_fit_model(train, knots, COMPARED_MODELS[model_name])
        deviance = _compute_deviance(model, test) if model else math.nan
        row_counts = train["n_rows"].sum(), test["n_rows"].sum()
        return pd.DataFrame(
            [(*key, *row_counts, deviance)] if is_held_out.any() else []
        )

    schema = (
        "fold int, model string, n_train bigint, n_test bigint, test_deviance double"
    )
    return (
        aggregate_cells(cells, "own_fold", *PREDICTORS)
        .withColumn("fold", explode(lit(list(range(n_folds)))))
        .withColumn("model", explode(lit(list(COMPARED_MODELS))))
        .groupBy("fold", "model")
        .applyInPandas(evaluate_fold, schema)
    )


def _compute_deviance(model: Model, cells: pd.DataFrame) -> float:
    log_odds = model.design.matrix(cells) @ model.fit.estimates
    fitted_loglik = log_likelihood(
        log_odds, cells["votes"].to_numpy(), cells["trials"].to_numpy()
    )
    return 2 * (cells["saturated"].sum() - fitted_loglik)
