"""Tests for the model on small synthetic datasets with known results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from tallyard.functions.names import NAME_PARTS
from tallyard.functions.spline import natural_spline_basis
from tallyard.model.fitting import (
    Model,
    NotEstimableError,
    UnsettledEstimateWarning,
    fit_model,
    score,
)
from tallyard.model.frame import PREDICTORS, ModelFrame
from tallyard.model.knots import build_basis_table, build_knot_table
from tallyard.model.multilevel import estimate_multilevel_effect
from tallyard.model.overview import compute_crude_odds_ratio
from tallyard.model.uncertainty import bootstrap_effect, resample_stations
from tallyard.model.variants import (
    cross_validate,
    estimate_effect_by_region,
    try_fit_model,
)
from tallyard.operators.tables import create_local_dataframe
from tests.support.rows import assert_same_rows, collect_rows

SCHEMA = (
    "party string, candidate_nr int, endorsed boolean, votes int, bureau_votes bigint"
)
FLAG_ONLY_ROWS = [
    ("A", 1, False, 8, 100),
    ("A", 1, False, 22, 200),
    ("A", 1, True, 12, 50),
    ("A", 1, True, 28, 80),
]
INVALID_ROWS = [
    ("A", 1, True, 0, 0),
    ("A", 1, True, None, 10),
    ("A", 1, True, -1, 10),
    ("A", 1, True, 11, 10),
    ("A", None, True, 1, 10),
    (None, 1, True, 1, 10),
    ("B", 1, True, 1, None),
]


def simulate_votes(spark, candidate_sd: float = 0.0, municipality_sd: float = 0.0):
    """Simulate 60 single-station municipalities with a true endorsement odds ratio of 4."""
    rng = np.random.default_rng(11)
    slots = [(party, position) for party in range(6) for position in range(1, 31)]
    candidate_effects = rng.normal(0, candidate_sd, len(slots))
    rows = []
    for municipality_id, municipality_effect in enumerate(
        rng.normal(0, municipality_sd, 60)
    ):
        for (party, position), candidate_effect in zip(slots, candidate_effects):
            endorsed = (position + party) % 9 == 0
            log_odds = (
                -3
                - party / 5
                - position / 12
                + math.log(4) * endorsed
                + candidate_effect
                + municipality_effect
            )
            votes = rng.binomial(2000, 1 / (1 + math.exp(-log_odds)))
            name_parts = f"No. {position}", None, f"of {party}"
            rows.append(
                (
                    f"P{party}",
                    position,
                    endorsed,
                    votes,
                    2000,
                    *[str(municipality_id)] * 2,
                    *name_parts,
                )
            )
    extra_fields = ", ".join(
        f"{name} string" for name in ("gemeente_id", "bureau_id", *NAME_PARTS)
    )
    return ModelFrame(
        create_local_dataframe(spark, rows, f"{SCHEMA}, {extra_fields}"),
        [*PREDICTORS, *NAME_PARTS],
    )


@pytest.fixture(scope="module")
def frame(spark):
    return simulate_votes(spark)


@pytest.fixture(scope="module")
def cells(frame):
    return frame.cells(likelihood=True)


@pytest.fixture(scope="module")
def model(cells):
    return fit_model(cells)


def test_flag_only_model_matches_closed_form(spark):
    frame = ModelFrame(
        create_local_dataframe(spark, FLAG_ONLY_ROWS + INVALID_ROWS, SCHEMA)
    )
    cells = frame.cells(likelihood=True)
    model = fit_model(cells)
    expected_effect = math.log(4), math.sqrt(1 / 30 + 1 / 270 + 1 / 40 + 1 / 90)
    assert model.design.terms == ["intercept", "endorsed"]
    assert model.effect() == pytest.approx(expected_effect, rel=1e-10)
    assert compute_crude_odds_ratio(cells).first() == pytest.approx(
        (40, 130, 30, 300, 4, *expected_effect)
    )
    statistics = model.statistics(cells).first()
    assert statistics == pytest.approx((4, 29.011579, 2.47318, 3, 2, 23.957806))

    shares_df = score(frame, cells, model).select("fitted_share")
    assert_same_rows(shares_df, [(0.1,)] * 2 + [(40 / 130,)] * 6 + [(None,)] * 3)


def test_aggregated_fit_matches_row_level_spark_ml_glm(frame, cells, model):
    feature_cols = [F.col("party") == party for party in model.design.parties[1:]]
    feature_cols += [
        *natural_spline_basis(F.col("candidate_nr"), model.design.knots),
        F.col("endorsed"),
    ]
    training_df = frame.rows().select(
        array_to_vector(array(*[col.cast("double") for col in feature_cols])).alias(
            "features"
        ),
        (F.col("votes") / F.col("bureau_votes")).alias("label"),
        "bureau_votes",
    )
    glm = GeneralizedLinearRegression(family="binomial", weightCol="bureau_votes").fit(
        training_df
    )
    *std_errors, intercept_std_error = glm.summary.coefficientStandardErrors
    statistics = model.statistics(cells).first()

    assert model.effect()[0] == pytest.approx(math.log(4), abs=4 * model.effect()[1])
    assert model.fit.estimates == pytest.approx(
        [glm.intercept, *glm.coefficients], abs=1e-6
    )
    assert np.diag(model.fit.covariance) ** 0.5 == pytest.approx(
        [intercept_std_error, *std_errors]
    )
    assert statistics.deviance == pytest.approx(glm.summary.deviance)
    assert statistics.null_deviance == pytest.approx(glm.summary.nullDeviance)
    assert statistics.aic == pytest.approx(glm.summary.aic)


def test_distributed_fit_matches_local_fit(cells, model):
    distributed_model = fit_model(cells.repartition(5), max_local_cells=10)
    assert distributed_model.design == model.design
    assert distributed_model.fit.estimates == pytest.approx(
        model.fit.estimates, abs=1e-9
    )
    assert distributed_model.fit.covariance == pytest.approx(model.fit.covariance)


def test_save_load_round_trip_preserves_scores(spark, frame, cells, model, tmp_path):
    store = model.save(spark, str(tmp_path))
    loaded_model = Model.load(spark.newSession(), str(tmp_path))
    assert_same_rows(
        score(frame, cells, loaded_model), score(frame, cells, model), tolerance=0
    )
    assert [
        row.term for row in store.read("coefficients").collect()
    ] == model.design.terms


@pytest.mark.parametrize("flag", ["false", "true", "party = 'P2'", "null"])
def test_constant_or_collinear_flag_raises_not_estimable(frame, flag):
    df = frame.rows().withColumn("endorsed", expr(flag).cast("boolean"))
    with pytest.raises(NotEstimableError, match="endorsed is constant"):
        fit_model(ModelFrame(df.dropna(subset="endorsed")).cells())


@pytest.mark.parametrize("party", ["0 sorts first", "Z sorts last"])
def test_party_without_votes_does_not_change_effect(spark, party):
    df = create_local_dataframe(
        spark, [*FLAG_ONLY_ROWS, (party, 1, False, 0, 90)], SCHEMA
    )
    model = fit_model(ModelFrame(df).cells())
    assert model.effect() == pytest.approx((math.log(4), 0.2704591432))
    assert not model.fit.is_proper


def test_drops_collinear_terms_when_knots_outnumber_positions(spark, tmp_path):
    rows = [("A", 1, False, 30, 100), ("A", 2, False, 10, 100), ("A", 2, True, 40, 130)]
    frame = ModelFrame(create_local_dataframe(spark, rows, SCHEMA))
    cells = frame.cells()
    fit_model(cells).save(spark, str(tmp_path))
    model = Model.load(spark, str(tmp_path))
    assert model.effect()[0] == pytest.approx(math.log(4))
    assert model.coefficients(spark).where("estimate IS NULL").count() == 2
    scored_df = score(frame, cells, model).select("votes", "expected_votes")
    assert_same_rows(scored_df, [(30, 30.0), (10, 10.0), (40, 40.0)])


def test_detects_separation_at_any_scale():
    for scale in (1, 10**4, 10**9):
        cells = pd.DataFrame(
            {
                "party": "A",
                "candidate_nr": [1, 1, 2, 3],
                "endorsed": [False, True, False, False],
                "votes": [30 * scale, 40 * scale, 0, 0],
                "trials": 100 * scale,
            }
        )
        assert try_fit_model(cells, (1.0, 3.0)) is None
        assert try_fit_model(cells.assign(votes=cells.votes + [0, 0, 1, 0]), (1.0, 3.0))


def test_non_estimable_region_does_not_affect_other_regions(spark):
    rows_by_region = {
        7: [*FLAG_ONLY_ROWS, ("No votes", 1, False, 0, 50)],
        1: FLAG_ONLY_ROWS[:2],
        2: [*FLAG_ONLY_ROWS[:2], ("A", 1, True, 0, 50)],
        3: [("No votes", 1, False, 0, 50)],
        None: FLAG_ONLY_ROWS,
    }
    rows = [
        (*row, region)
        for region, region_rows in rows_by_region.items()
        for row in region_rows
    ]
    frame = ModelFrame(
        create_local_dataframe(spark, rows, f"{SCHEMA}, region int"),
        ["region", *PREDICTORS],
    )
    assert_same_rows(
        estimate_effect_by_region(frame.cells()),
        [
            (7, 4, math.log(4), 0.2704591432, 4.0),
            (1, 2, None, None, None),
            (2, 3, None, None, None),
        ],
    )


def test_fold_with_empty_training_set_has_null_deviance_value(spark):
    rows = [
        (*row, gemeente_id)
        for row, gemeente_id in zip(FLAG_ONLY_ROWS, ["10", "15", "1x", ""])
    ]
    assert_same_rows(
        cross_validate(
            ModelFrame(
                create_local_dataframe(spark, rows, f"{SCHEMA}, gemeente_id string")
            )
        ),
        [(0, "with_flag", 0, 0, None), (0, "without_flag", 0, 0, None)],
    )


def test_knots_are_exact_quantiles(spark):
    def make_positions_df(*values):
        return create_local_dataframe(
            spark, [(v, 1) for v in values], "candidate_nr int, frame_rows bigint"
        )

    knots_df = build_knot_table(
        make_positions_df(1, 1, 2, 3, 5, 8, 13, 21, 34, 50, None)
    )
    assert collect_rows(knots_df) == list(
        zip(range(0, 101, 20), [1, 1.8, 4.2, 10, 23.6, 50])
    )
    assert collect_rows(build_knot_table(make_positions_df(None))) == [
        (p, None) for p in range(0, 101, 20)
    ]
    assert collect_rows(build_basis_table(make_positions_df(4, 4))) == []


def test_replicates_are_independent_full_size_samples_with_replacement(spark):
    stations_df = spark.range(4000).selectExpr("nullif(string(id), '0') AS bureau_id")
    draws = np.array(
        [list(row.draws) for row in resample_stations(stations_df, 200, [1]).collect()]
    )
    assert set(draws.sum(axis=0)) == {4000}
    assert (draws.mean(), draws.var()) == pytest.approx((1, 1), abs=0.01)
    assert np.abs(np.corrcoef(draws.T) - np.eye(200)).max() < 0.08


def make_sparse_frame(spark, n_voting_stations: int) -> ModelFrame:
    """Build 30 stations, of which only `n_voting_stations` give the endorsed candidate a vote."""
    rows = [
        (
            "A",
            1,
            endorsed,
            int(station < n_voting_stations) if endorsed else 9,
            20,
            str(station),
        )
        for station in range(30)
        for endorsed in (False, True)
    ]
    return ModelFrame(
        create_local_dataframe(spark, rows, f"{SCHEMA}, bureau_id string")
    )


def test_bootstrap_resamples_non_estimable_replicates(spark):
    frame = make_sparse_frame(spark, 2)
    cells = frame.cells()
    with pytest.warns(UnsettledEstimateWarning, match="drawn again"):
        result = bootstrap_effect(
            frame, cells, fit_model(cells), n_replicates=40
        ).first()
    assert result.n_replicates == 40 and -7 < result.effect_low < result.effect


def test_non_finite_effect_warns_on_fit_and_fails_bootstrap(spark):
    frame = make_sparse_frame(spark, 0)
    cells = frame.cells()
    with pytest.warns(UnsettledEstimateWarning, match="endorsed has no finite"):
        model = fit_model(cells)
    with pytest.raises(NotEstimableError, match="only 0 of 6"):
        bootstrap_effect(frame, cells, model, n_replicates=2)


@pytest.mark.filterwarnings("error::tallyard.model.fitting.UnsettledEstimateWarning")
def test_party_without_votes_does_not_warn(spark):
    df = create_local_dataframe(
        spark, [*FLAG_ONLY_ROWS, ("B", 1, False, 0, 50)], SCHEMA
    )
    assert fit_model(ModelFrame(df).cells()).effect()[0] == pytest.approx(math.log(4))


def test_bootstrap_is_independent_of_partitioning(frame, cells, model):
    frames = [ModelFrame(frame.counts.repartition(n), frame.slot) for n in (1, 7)]
    assert_same_rows(
        *[
            bootstrap_effect(repartitioned, cells, model, n_replicates=20)
            for repartitioned in frames
        ]
    )


def test_multilevel_model_recovers_simulated_parameters(spark):
    result = estimate_multilevel_effect(
        simulate_votes(spark, candidate_sd=0.5, municipality_sd=0.3)
    ).first()
    assert result.converged
    assert (result.n_candidates, result.n_municipalities) == (180, 60)
    assert result.odds_ratio_low < 4 < result.odds_ratio_high
    assert result.candidate_sd == pytest.approx(0.5, rel=0.15)
    assert result.municipality_sd == pytest.approx(0.3, rel=0.2)
    # With 18 of 180 candidates endorsed, candidate random effects alone imply this standard error.
    assert result.std_error == pytest.approx(
        0.5 * math.sqrt(1 / 18 + 1 / 162), rel=0.15
    )
    assert result.std_error > 10 * result.pooled_error


def test_multilevel_model_matches_pooled_model_without_random_effects(frame):
    result = estimate_multilevel_effect(frame).first()
    assert result.converged
    assert max(result.candidate_sd, result.municipality_sd) < 0.02
    assert result.effect == pytest.approx(result.pooled_effect, abs=result.pooled_error)
