"""Tests for PCA and clustering of party shares per station, checked against NumPy."""

import math

import numpy as np
import pytest

from tallyard.electorate import queries
from tallyard.electorate.profiles import StationProfiles
from tallyard.operators.tables import create_local_dataframe
from tests.support.rows import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def votes(database):
    """Return a station-by-party vote matrix for stations with votes, NaN for unlisted parties."""
    party_totals = database.sql(
        "SELECT bureau_id, party_id, coalesce(sum(votes), 0)::DOUBLE AS votes FROM staged_votes "
        "WHERE bureau_id IS NOT NULL AND party_id IS NOT NULL GROUP BY ALL"
    ).df()
    pivoted = party_totals.pivot(index="bureau_id", columns="party_id", values="votes")
    return pivoted[pivoted.sum(axis=1) > 0].sort_index().sort_index(axis=1)


@pytest.fixture(scope="module")
def shares(votes):
    return votes.div(votes.sum(axis=1), axis=0)


def reference_pca(shares):
    matrix = shares.fillna(0).to_numpy()
    _, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    return singular_values**2 / np.sum(singular_values**2), components


def test_principal_components_match_reference(spark, data_dir, shares):
    explained_variance, components = reference_pca(shares)
    expected = [
        (index + 1, int(party), float(loading), float(explained_variance[index]))
        for index, component in enumerate(components[:3])
        for party, loading in zip(
            shares.columns, component * np.sign(max(component, key=abs))
        )
    ]
    assert_same_rows(
        queries.party_share_components(spark, data_dir), expected, tolerance=1e-7
    )


def test_clusters_converge_and_outperform_first_component_binning(
    spark, data_dir, votes, shares
):
    clusters = (
        queries.cluster_stations(spark, data_dir)
        .toPandas()
        .set_index("bureau_id")
        .sort_index()
    )
    matrix = shares.fillna(0)
    centroids = matrix.groupby(clusters.cluster_nr).mean().to_numpy()
    distances = np.linalg.norm(matrix.to_numpy()[:, None] - centroids, axis=2)

    assert clusters.votes.to_dict() == votes.sum(axis=1).to_dict()
    assert clusters.cluster_nr.unique().tolist() == [1, 2, 3, 4, 5]
    assigned_distances = distances[np.arange(len(clusters)), clusters.cluster_nr - 1]
    assert clusters.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-12)
    assert np.mean(distances.argmin(axis=1) + 1 == clusters.cluster_nr) >= 0.98

    sorted_by_pc1 = matrix.to_numpy()[
        np.argsort(matrix.to_numpy() @ reference_pca(shares)[1][0])
    ]
    baseline_inertia = sum(
        np.sum((bucket - bucket.mean(axis=0)) ** 2)
        for bucket in np.array_split(sorted_by_pc1, 5)
    )
    assert np.sum(assigned_distances**2) <= baseline_inertia


@pytest.mark.parametrize("n_stations", [0, 1, 3])
def test_identical_stations_have_no_correlations_or_components(spark, n_stations):
    rows = [
        (f"s{n}", party, (n + 1) * party) for n in range(n_stations) for party in (1, 2)
    ]
    rows += [("empty", 1, 0), ("empty", 2, None), (None, 3, 5), ("s0", None, 5)]
    votes_df = create_local_dataframe(
        spark, rows, "bureau_id string, party_id int, votes int"
    )
    profiles = StationProfiles.of(votes_df)
    assert collect_rows(profiles.correlations()) == [(1, 2, n_stations, None)]
    assert collect_rows(profiles.components()) == []
    assert collect_rows(profiles.clusters().select("cluster_nr")) == [(1,)] * n_stations
