"""Tests for the model queries against row-level NumPy fits on the SQL-defined model frame."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyard.definitions import load_sql_definition
from tallyard.model import queries
from tallyard.plans.queries import WHAT_IF_PARTY, endorsement_analysis
from tests.support.plain_regression import (
    ReferenceFit,
    binomial_interval,
    deviance,
    binomial_log_pmf,
)
from tests.support.rows import assert_same_rows, assert_same_tables

NAME_COLUMNS = ["first_name", "infix", "last_name"]
TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def frame(database) -> pd.DataFrame:
    query = (
        "SELECT *, concat_ws(' ', first_name, infix, last_name) IN (FROM endorsed_names)"
        f" AS endorsed FROM ({load_sql_definition('main_view')})"
    )
    return database.sql(query).to_arrow_table().to_pandas()


@pytest.fixture(scope="module")
def rows(frame) -> pd.DataFrame:
    has_predictors = frame.party.notna() & frame.candidate_nr.notna()
    return frame[
        has_predictors
        & (frame.bureau_votes > 0)
        & frame.votes.between(0, frame.bureau_votes)
    ]


@pytest.fixture(scope="module")
def fit(frame, rows) -> ReferenceFit:
    quantiles = np.percentile(frame.candidate_nr.dropna(), range(0, 101, 20))
    return ReferenceFit(rows, np.unique(quantiles.round(6)))


def filter_parties_with_votes(rows: pd.DataFrame) -> pd.DataFrame:
    return rows[rows.party.isin(rows.party[rows.votes > 0])]


def pandas_to_tuples(pdf: pd.DataFrame) -> list[tuple]:
    return [
        tuple(None if pd.isna(v) else v for v in row)
        for row in pdf.astype(object).values
    ]


def compute_counterfactual(votes: int, total_votes: int, effect: float) -> tuple:
    odds = votes / (total_votes - votes) * math.exp(effect)
    return (
        votes,
        total_votes,
        odds / (1 + odds),
        *binomial_interval(total_votes, odds / (1 + odds)),
    )


def test_coefficients_match_reference(spark, data_dir, fit):
    party_term_indices = {
        f"party={party}": index for index, party in enumerate(fit.parties) if index
    }
    expected = []
    for term, index in {**party_term_indices, "endorsed": -1}.items():
        estimate = fit.estimates[index]
        std_error = fit.errors[index]
        p_value = math.erfc(abs(estimate / std_error) / math.sqrt(2))
        expected.append(
            (
                term,
                estimate,
                std_error,
                estimate / std_error,
                p_value,
                math.exp(estimate),
            )
        )
    assert_same_rows(
        queries.endorsement_model_coefficients(spark, data_dir), expected, TOLERANCE
    )


def test_fit_statistics_match_reference(spark, data_dir, rows, fit):
    shares = fit.shares(rows)
    n_params = len(fit.estimates)
    null_deviance = deviance(rows, rows.votes.sum() / rows.bureau_votes.sum())
    aic = 2 * n_params - 2 * sum(
        map(binomial_log_pmf, rows.bureau_votes, rows.votes, shares)
    )
    expected = (
        len(rows),
        null_deviance,
        deviance(rows, shares),
        len(rows) - 1,
        len(rows) - n_params,
        aic,
    )
    assert_same_rows(
        queries.endorsement_model_fit_statistics(spark, data_dir), [expected]
    )


def test_saved_model_scores_match_reference(spark, data_dir, frame, fit):
    scorable = frame[frame.party.isin(fit.parties) & frame.candidate_nr.notna()]
    expected = frame[
        ["bureau_id", "party", "candidate_nr", "endorsed", "votes", "bureau_votes"]
    ]
    expected = expected.assign(share=pd.Series(fit.shares(scorable), scorable.index))
    expected = expected.assign(due=expected.share * expected.bureau_votes)
    actual = queries.score_saved_model(spark, data_dir).toArrow()
    expected.columns = actual.schema.names
    assert_same_tables(actual, pa.Table.from_pandas(expected, actual.schema), TOLERANCE)


def test_candidate_overperformance_matches_reference(spark, data_dir, rows, fit):
    candidate_rows = rows.assign(due=fit.shares(rows) * rows.bureau_votes)[
        rows.candidate_id.notna()
    ]
    totals = candidate_rows.groupby(["party", *NAME_COLUMNS, "endorsed"], dropna=False)[
        ["votes", "due"]
    ].sum()
    expected = (
        totals.assign(ratio=totals.votes / totals.due)
        .astype({"votes": int})
        .reset_index()
    )
    actual = queries.candidate_overperformance(spark, data_dir)
    assert_same_rows(actual, pandas_to_tuples(expected), TOLERANCE)


def test_endorsement_analysis_matches_reference(spark, data_dir, frame, fit):
    votes = frame.votes[
        (frame.party == WHAT_IF_PARTY) & (frame.candidate_nr == 22)
    ].sum()
    effect = fit.estimates[-1]
    std_error = fit.errors[-1]
    counterfactual = compute_counterfactual(int(votes), int(frame.votes.sum()), effect)
    expected = [(effect, std_error, math.exp(effect), *counterfactual)]
    assert_same_rows(endorsement_analysis(spark, data_dir), expected, TOLERANCE)


def test_what_if_all_positions_matches_reference(spark, data_dir, frame, fit):
    total_votes = int(frame.votes.sum())
    expected = [
        (
            party,
            int(position),
            *compute_counterfactual(int(votes), total_votes, fit.estimates[-1]),
        )
        for (party, position), votes in frame.groupby(["party", "candidate_nr"])
        .votes.sum()
        .items()
    ]
    assert_same_rows(
        queries.what_if_all_positions(spark, data_dir), expected, TOLERANCE
    )


def test_effect_by_region_matches_reference(spark, data_dir, rows, fit):
    expected = []
    for region, region_rows in rows.groupby(rows.kieskring_id.astype(float)):
        region_fit = ReferenceFit(filter_parties_with_votes(region_rows), fit.knots)
        effect = region_fit.estimates[-1]
        expected.append(
            (
                int(region),
                len(region_fit.rows),
                effect,
                region_fit.errors[-1],
                math.exp(effect),
            )
        )
    assert_same_rows(
        queries.endorsement_effect_by_region(spark, data_dir), expected, TOLERANCE
    )


def test_gender_effect_matches_reference(spark, data_dir, rows, fit):
    rows_with_gender = rows[rows.gender.isin(["v", "m"])]
    gender_fit = ReferenceFit(
        rows_with_gender.assign(woman=rows_with_gender.gender == "v"),
        fit.knots,
        ("woman", "endorsed"),
    )
    expected = [
        (term, estimate, std_error, math.exp(estimate), len(rows_with_gender))
        for term, estimate, std_error in zip(
            gender_fit.flags, gender_fit.estimates[-2:], gender_fit.errors[-2:]
        )
    ]
    assert_same_rows(queries.gender_effect_model(spark, data_dir), expected, TOLERANCE)


def test_cross_validation_matches_reference(spark, data_dir, rows, fit):
    folds = rows.gemeente_id.str[-1].astype(int) % 5
    expected = []
    for fold in set(folds):
        train = filter_parties_with_votes(rows[folds != fold])
        test = rows[(folds == fold) & rows.party.isin(train.party)]
        for variant, flags in {"with_flag": ("endorsed",), "without_flag": ()}.items():
            shares = ReferenceFit(train, fit.knots, flags).shares(test)
            expected.append(
                (fold, variant, len(train), len(test), deviance(test, shares))
            )
    assert_same_rows(
        queries.endorsement_model_cross_validation(spark, data_dir), expected, TOLERANCE
    )


def test_clustered_standard_errors_match_reference(spark, data_dir, rows, fit):
    residuals = (rows.votes - fit.shares(rows) * rows.bureau_votes).to_numpy()
    scores = pd.DataFrame(fit.terms(rows) * residuals[:, None], rows.index)
    expected = []
    for level in ("bureau", "gemeente"):
        cluster_scores = (
            scores.groupby(rows[f"{level}_id"], dropna=False).sum().to_numpy()
        )
        clustered_error = math.sqrt(
            (fit.covariance @ cluster_scores.T @ cluster_scores @ fit.covariance)[
                -1, -1
            ]
        )
        expected.append(
            (
                level,
                len(cluster_scores),
                fit.estimates[-1],
                fit.errors[-1],
                clustered_error,
            )
        )
    assert_same_rows(
        queries.endorsement_clustered_error(spark, data_dir), expected, TOLERANCE
    )


def test_bootstrap_matches_reference_station_resampling(spark, data_dir, rows, fit):
    cell_keys = ["party", "candidate_nr", "endorsed"]
    grouped = rows.fillna({"bureau_id": ""}).groupby([*cell_keys, "bureau_id"])[
        ["votes", "bureau_votes"]
    ]
    votes, trials = (
        grouped.sum()[column].unstack(fill_value=0)
        for column in ("votes", "bureau_votes")
    )
    n_stations, effects = votes.shape[1], []
    rng = np.random.default_rng(0)
    for draws in rng.multinomial(n_stations, [1 / n_stations] * n_stations, 600):
        cells = pd.DataFrame(
            {"votes": votes @ draws, "bureau_votes": trials @ draws}
        ).reset_index()
        effects.append(
            ReferenceFit(
                filter_parties_with_votes(cells[cells.bureau_votes > 0]), fit.knots
            ).estimates[-1]
        )

    result = queries.endorsement_bootstrap(spark, data_dir).first()
    expected_std_error = np.std(effects)
    assert result[:3] == pytest.approx((fit.estimates[-1], n_stations, 200))
    assert result.std_error == pytest.approx(expected_std_error, rel=0.25)
    assert result[4:] == pytest.approx(
        tuple(np.percentile(effects, [2.5, 97.5])), abs=expected_std_error
    )


def test_multilevel_model_has_larger_standard_error_than_pooled(
    spark, data_dir, rows, fit
):
    result = queries.endorsement_multilevel_model(spark, data_dir).first()
    assert result.converged
    assert result.n_municipalities == rows.gemeente_id.nunique()
    assert result.pooled_effect == pytest.approx(fit.estimates[-1])
    assert result.std_error > result.pooled_error
    assert 1 < result.odds_ratio_low < result.odds_ratio < result.odds_ratio_high
