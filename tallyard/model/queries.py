"""Model queries over a directory of input tables. Models are saved to a scratch directory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.model import knots, overview, uncertainty, variants, what_if
from tallyard.model.design import PARTY_PREFIX
from tallyard.model.fitting import Model, fit_model, compute_overperformance, score
from tallyard.model.frame import FRAME_COLUMNS, MODEL_COLUMNS, PREDICTORS, ModelFrame
from tallyard.model.multilevel import estimate_multilevel_effect
from tallyard.scratch import new_scratch_path
from tallyard.sources import dataset
from tallyard.warehouse.queries import derive_tables

# List position and odds ratio for the per-municipality what-if scenario.
WHAT_IF_POSITION = 22
WHAT_IF_ODDS_RATIO = 4.0


def endorsement_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of `main`, with a flag for whether its candidate is endorsed."""
    return (
        _load_model_frame(spark, data_dir, FRAME_COLUMNS).rows().select(*FRAME_COLUMNS)
    )


def check_endorsed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the matches per endorsed name, to catch typos and shared names before fitting."""
    names = dataset.endorsed_names(spark, data_dir)
    return overview.summarise_name_matches(
        _load_model_frame(spark, data_dir).cells(), names
    )


def crude_endorsement_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endorsement odds ratio without adjusting for party or position."""
    return overview.compute_crude_odds_ratio(_load_model_frame(spark, data_dir).cells())


def position_spline_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact range and quintiles of list position."""
    return knots.build_knot_table(
        knots.count_rows_per_slot(derive_tables(spark, data_dir))
    )


def position_spline_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spline features for every list position."""
    return knots.build_basis_table(
        knots.count_rows_per_slot(derive_tables(spark, data_dir))
    )


def model_design_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed share for each party, position and endorsement flag."""
    return overview.build_design_table(_load_model_frame(spark, data_dir).cells())


def endorsement_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, then return the coefficients independent of the spline basis."""
    saved = fit_model(_load_model_frame(spark, data_dir).cells()).save(
        spark, new_scratch_path(spark, "model")
    )
    term = col("term")
    return saved.read("coefficients").filter(
        term.startswith(PARTY_PREFIX) | (term == "endorsed")
    )


def endorsement_model_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's deviance, degrees of freedom and AIC."""
    cells = _load_model_frame(spark, data_dir).cells(likelihood=True)
    return fit_model(cells).statistics(cells)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the model, then predict the votes for every candidate at every station."""
    frame, cells, model = _load_and_fit_model(spark, data_dir)
    model_path = model.save(spark, new_scratch_path(spark, "model")).location
    scored = score(frame, cells, Model.load(spark, model_path))
    return scored.select(
        "bureau_id",
        *PREDICTORS,
        "votes",
        "bureau_votes",
        "fitted_share",
        "expected_votes"
    )


def candidate_overperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate's votes with those predicted from party, position and endorsement."""
    _, cells, model = _load_and_fit_model(spark, data_dir)
    return compute_overperformance(cells, model)


def what_if_all_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national vote interval for each list position if it were endorsed."""
    _, cells, model = _load_and_fit_model(spark, data_dir)
    return what_if.simulate_all_positions(cells, math.exp(model.effect()[0]))


def what_if_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-municipality vote intervals for each party's position 22 at 4 times its odds."""
    staged_votes = dataset.staged_votes(spark, data_dir)
    return what_if.simulate_by_municipality(
        staged_votes, WHAT_IF_POSITION, WHAT_IF_ODDS_RATIO
    )


def endorsement_effect_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the endorsement effect separately for each electoral region."""
    return variants.estimate_effect_by_region(
        _load_model_frame(spark, data_dir).cells()
    )


def gender_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of a candidate being a woman jointly with the endorsement effect."""
    return variants.estimate_effect_with_gender(
        _load_model_frame(spark, data_dir).cells()
    )


def endorsement_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether the endorsement flag improves predictions for held-out municipalities."""
    return variants.cross_validate(_load_model_frame(spark, data_dir))


def endorsement_clustered_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster-robust standard errors of the effect, by station and by municipality."""
    return uncertainty.compute_clustered_errors(*_load_and_fit_model(spark, data_dir))


def endorsement_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty of the effect with a cluster bootstrap over polling stations."""
    return uncertainty.bootstrap_effect(*_load_and_fit_model(spark, data_dir))


def endorsement_multilevel_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect with a separate intercept for each candidate and municipality."""
    return estimate_multilevel_effect(_load_model_frame(spark, data_dir))


def _load_model_frame(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MODEL_COLUMNS
) -> ModelFrame:
    names = dataset.endorsed_names(spark, data_dir)
    return ModelFrame.of(derive_tables(spark, data_dir), names, columns)


def _load_and_fit_model(
    spark: SparkSession, data_dir: str
) -> tuple[ModelFrame, DataFrame, Model]:
    frame = _load_model_frame(spark, data_dir)
    cells = frame.cells()
    return frame, cells, fit_model(cells)
