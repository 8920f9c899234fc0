"""Spatial interpolation and autocorrelation of party vote shares.

Only postcodes with a centroid are included. A *site* is a postcode where a polling station counted
votes for a known party.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    map_from_entries,
    posexplode,
    struct,
    try_divide,
    when,
)

from tallyard.functions.numeric import null_to_zero
from tallyard.geography.places import measure_postcodes, aggregate_postcode_votes
from tallyard.operators.proximity import join_within_radius
from tallyard.operators.tables import create_local_dataframe
from tallyard.scratch import materialize

ESTIMATE_RADIUS_M = 1000
BAND_WIDTH_M = 500
N_BANDS = 4


def estimate_party_shares(
    staged_df: DataFrame, shapes_df: DataFrame, radius: float = ESTIMATE_RADIUS_M
) -> DataFrame:
    """Estimate each party's `share` per postcode from the `n_sites` closer than `radius` metres.

    A site's weight decays linearly from 1 at distance 0 to 0 at the radius. A postcode with no
    sites in range yields one row with a null party.
    """
    centroids_df = _materialize_centroids(shapes_df)
    nearby_df = join_within_radius(
        centroids_df, _aggregate_site_votes(staged_df, centroids_df), radius
    )
    party_votes_df = nearby_df.select(
        "point.postcode", "distance", posexplode("site.votes")
    )
    postcode_window = Window.partitionBy("postcode")
    estimates_df = (
        party_votes_df.groupBy("postcode", col("key").alias("party_id"))
        .agg(
            F.sum(col("value") * (1 - col("distance") / radius)).alias("weighted"),
            count_if(col("pos") == 0).alias("sites_led"),
        )
        .select(
            "postcode",
            "party_id",
            F.sum("sites_led").over(postcode_window).alias("n_sites"),
            try_divide("weighted", F.sum("weighted").over(postcode_window)).alias(
                "share"
            ),
        )
    )
    all_postcodes_df = centroids_df.select("postcode").join(
        estimates_df, "postcode", "left"
    )
    return all_postcodes_df.withColumn("n_sites", null_to_zero("n_sites"))


def compute_spatial_autocorrelation(
    staged_df: DataFrame,
    shapes_df: DataFrame,
    band_width: float = BAND_WIDTH_M,
    n_bands: int = N_BANDS,
) -> DataFrame:
    """Compute Moran's I of each party's share across sites, per pairwise distance `band`.

    The value is near 1 when neighbouring sites vote alike and near 0 when they are uncorrelated.
    It is null if the band has no pairs or the share has zero variance.
    """
    sites_df = _aggregate_site_votes(staged_df, _materialize_centroids(shapes_df))
    n_sites = sites_df.count()
    shares_df = sites_df.select("total", explode("votes")).selectExpr(
        "key", "value / total AS share"
    )
    mean_shares = sorted(
        shares_df.groupBy("key").agg(F.sum("share") / n_sites).collect()
    )
    deviations = [
        null_to_zero(col("votes")[party]) / col("total") - mean
        for party, mean in mean_shares
    ]
    deviations_df = sites_df.select(
        "postcode", "x", "y", array(*deviations).cast("array<double>").alias("z")
    )

    has_variance = F.min("col") < F.max("col")
    variances_df = (
        deviations_df.select(posexplode("z"))
        .groupBy("pos")
        .agg(when(has_variance, avg(col("col") ** 2)).alias("variance"))
    )
    band = (floor(col("distance") / band_width) + 1).cast("int").alias("band")
    covariances_df = (
        join_within_radius(deviations_df, deviations_df, band_width * n_bands)
        .filter("point.postcode < site.postcode")
        .select(band, "site.z", posexplode("point.z"))
        .groupBy("pos", "band")
        .agg(
            count("*").alias("n"), avg(col("col") * get("z", "pos")).alias("covariance")
        )
    )
    party_band_rows = [
        (party_idx, party, band_idx + 1, n_sites)
        for party_idx, (party, _) in enumerate(mean_shares)
        for band_idx in range(n_bands)
    ]
    return (
        create_local_dataframe(
            sites_df.sparkSession,
            party_band_rows,
            "pos int, party_id int, band int, n_sites bigint",
        )
        .join(variances_df, "pos")
        .join(covariances_df, ["pos", "band"], "left")
        .withColumns(
            {
                "n_pairs": null_to_zero("n"),
                "morans_i": try_divide("covariance", "variance"),
            }
        )
        .select("party_id", "band", "n_sites", "n_pairs", "morans_i")
    )


def _materialize_centroids(shapes_df: DataFrame) -> DataFrame:
    centroids_df = measure_postcodes(shapes_df).selectExpr(
        "postcode", "x_centroid AS x", "y_centroid AS y"
    )
    return materialize(centroids_df.dropna(), "places")


def _aggregate_site_votes(staged_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Return one row per site with its centroid, a `votes` map keyed by party, and the `total`."""
    party_votes_df = aggregate_postcode_votes(
        staged_df.filter("party_id IS NOT NULL AND votes > 0"), "party_id"
    )
    votes_by_party = map_from_entries(collect_list(struct("party_id", "votes"))).alias(
        "votes"
    )
    totals_df = (
        party_votes_df.dropna()
        .groupBy("postcode")
        .agg(votes_by_party, F.sum("votes").alias("total"))
    )
    return materialize(centroids_df.join(totals_df, "postcode"), "sites")
