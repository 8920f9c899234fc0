"""Correlation, PCA and clustering on the party share vectors of polling stations."""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from tallyard.functions.numeric import null_to_zero, sum_or_zero
from tallyard.operators.kmeans import cluster_vectors
from tallyard.operators.moments import Moments, compute_vector_moments
from tallyard.operators.tables import create_local_dataframe
from tallyard.scratch import materialize

N_COMPONENTS = 3
N_CLUSTERS = 5


def aggregate_station_party_votes(vote_df: DataFrame) -> DataFrame:
    """Sum votes by station and party, excluding rows where either id is null."""
    return (
        vote_df.filter(isnotnull("bureau_id") & isnotnull("party_id"))
        .groupBy("bureau_id", "party_id")
        .agg(sum_or_zero("votes").alias("votes"))
    )


@dataclass(frozen=True)
class StationProfiles:
    """Party share vectors for all stations with a positive vote total.

    `stations` has the columns `bureau_id`, `votes` and `shares`, with shares in `parties` order.
    Only the party list and party-by-party matrices are collected to the driver.
    """

    parties: list[int]
    stations: DataFrame

    @classmethod
    def of(cls, vote_df: DataFrame) -> "StationProfiles":
        """Build profiles from vote rows. A party missing from a station gets a share of 0."""
        party_votes_df = aggregate_station_party_votes(vote_df)
        parties = sorted(party_votes_df.agg(collect_set("party_id")).first()[0])
        votes_by_party = map_from_entries(collect_list(struct("party_id", "votes")))
        shares = transform(
            lit(parties).cast("array<int>"),
            lambda party: null_to_zero(try_element_at("by_party", party))
            / col("votes"),
        )
        stations_df = (
            party_votes_df.groupBy("bureau_id")
            .agg(F.sum("votes").alias("votes"), votes_by_party.alias("by_party"))
            .filter(col("votes") > 0)
            .select("bureau_id", "votes", shares.alias("shares"))
        )
        return cls(parties, stations_df)

    def correlations(self) -> DataFrame:
        """Return the unweighted Pearson correlation of station shares for each pair of parties."""
        corr_matrix = self._moments.correlations()
        rows = [
            (party_a, party_b, self._moments.count, corr_matrix[i, j])
            for (i, party_a), (j, party_b) in combinations(enumerate(self.parties), 2)
        ]
        return self._table(
            rows, "party_a int, party_b int, n_stations bigint, correlation double"
        )

    def components(self, n_components: int = N_COMPONENTS) -> DataFrame:
        """Return party loadings and explained variance for the top principal components."""
        rows = [
            (component_nr, party, loading, explained_variance)
            for component_nr, (explained_variance, loadings) in enumerate(
                self._moments.components()[:n_components], 1
            )
            for party, loading in zip(self.parties, loadings)
        ]
        return self._table(
            rows, "component int, party_id int, loading double, explained double"
        )

    def clusters(self, n_clusters: int = N_CLUSTERS) -> DataFrame:
        """Return each station's k-means cluster and its distance to the centroid.

        Clusters are numbered in order of their lowest `bureau_id`.
        """
        materialized = StationProfiles(
            self.parties, materialize(self.stations, "profiles")
        )
        if materialized._moments.count == 0:
            schema = "bureau_id string, votes bigint, cluster_nr int, distance double"
            return self._table([], schema)
        components = materialized._moments.components()
        principal_axis = components[0][1] if components else np.zeros(len(self.parties))
        clustered_df = cluster_vectors(
            materialized.stations, "shares", n_clusters, principal_axis
        )

        min_id_rows = (
            clustered_df.groupBy("cluster")
            .agg(F.min("bureau_id").alias("first"))
            .collect()
        )
        cluster_order = [
            row.cluster for row in sorted(min_id_rows, key=lambda row: row.first)
        ]
        cluster_nr = array_position(lit(cluster_order), col("cluster")).cast("int")
        return clustered_df.select(
            "bureau_id", "votes", cluster_nr.alias("cluster_nr"), "distance"
        )

    @cached_property
    def _moments(self) -> Moments:
        return compute_vector_moments(self.stations, "shares", len(self.parties))

    def _table(self, rows: list[tuple], schema: str) -> DataFrame:
        return create_local_dataframe(self.stations.sparkSession, rows, schema)
