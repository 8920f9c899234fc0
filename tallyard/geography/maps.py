"""Results by grid cell, district and population density, and distances to polling stations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    isnotnull,
    lit,
    row_number,
    sqrt,
    substring,
    try_divide,
    when,
)

from tallyard.functions.numeric import share_of_group, sum_or_zero
from tallyard.geography.places import (
    geocode_votes,
    measure_postcodes,
    aggregate_postcode_votes,
    get_station_postcodes,
)
from tallyard.operators.joins import with_group_aggregates
from tallyard.operators.nearest import compute_nearest_distance
from tallyard.operators.regions import find_connected_regions
from tallyard.scratch import materialize
from tallyard.warehouse.tables import compute_shape_metrics

CELL_METRES = 1000
DISTRICT_DIGITS = 4

# Inclusive lower bound of each population density band, in inhabitants per square kilometre.
DENSITY_BANDS = {
    "under_500": 0,
    "500_to_2500": 500,
    "2500_to_10000": 2500,
    "10000_up": 10000,
}


def compute_shares_by_density(staged_df: DataFrame, shapes_df: DataFrame) -> DataFrame:
    """Compute party votes and shares by the population density band of the station's postcode."""
    population = when(col("population") >= 0, col("population"))
    density = try_divide(population * 1e6, "area_m2")
    band_cases = [
        when(density >= lower, band) for band, lower in reversed(DENSITY_BANDS.items())
    ]
    return (
        geocode_votes(staged_df, shapes_df)
        .groupBy(coalesce(*band_cases, lit("unknown")).alias("band"), "party_id")
        .agg(F.sum("votes").alias("votes"))
        .withColumn("share", share_of_group("votes", "band"))
    )


def compute_vote_centres(staged_df: DataFrame, shapes_df: DataFrame) -> DataFrame:
    """Compute each party's vote-weighted centroid and the RMS distance of its votes from it.

    The distance uses a second pass over the postcode totals, because the one-pass formula is
    numerically unstable for coordinates this large.
    """
    votes = col("votes")
    x = col("x_centroid")
    y = col("y_centroid")
    geocoded_df = geocode_votes(
        staged_df.filter((votes > 0) & isnotnull("party_id")), shapes_df
    )
    geocoded_df = materialize(
        geocoded_df.filter(x.isNotNull()).select("party_id", votes, x, y), "located"
    )
    centre_aggs = {
        "x_centre": _weighted_mean(x, votes),
        "y_centre": _weighted_mean(y, votes),
    }
    squared_distance = (x - col("x_centre")) ** 2 + (y - col("y_centre")) ** 2
    spread = sqrt(_weighted_mean(squared_distance, votes))
    return (
        with_group_aggregates(geocoded_df, ["party_id"], **centre_aggs)
        .groupBy("party_id")
        .agg(F.sum(votes), *map(F.min, centre_aggs), spread)
        .toDF("party_id", "votes", *centre_aggs, "spread_m")
    )


def build_vote_grid(
    staged_df: DataFrame, shapes_df: DataFrame, cell_metres: int = CELL_METRES
) -> DataFrame:
    """Aggregate party votes and shares per square grid cell, and flag each cell's winner."""
    cell_cols = {
        f"cell_{c}": floor(col(f"{c}_centroid") / cell_metres).cast("int") for c in "xy"
    }
    rank = row_number().over(
        Window.partitionBy(*cell_cols).orderBy(desc("votes"), "party_id")
    )
    return (
        geocode_votes(staged_df.filter(isnotnull("party_id")), shapes_df)
        .filter(isnotnull("x_centroid"))
        .withColumns(cell_cols)
        .groupBy(*cell_cols, "party_id")
        .agg(F.sum("votes").alias("votes"))
        .withColumn("share", share_of_group("votes", *cell_cols))
        .withColumn("is_winner", (rank == 1) & (col("votes") > 0))
    )


def find_strongholds(grid_df: DataFrame) -> DataFrame:
    """Find the connected regions won by the same party in the output of `build_vote_grid`.

    Each region is identified by its first cell.
    """
    column_mapping = {
        "cell_x": "x",
        "cell_y": "y",
        "party_id": "label",
        "votes": "weight",
    }
    regions_df = find_connected_regions(
        grid_df.filter("is_winner").withColumnsRenamed(column_mapping)
    )
    return regions_df.toDF("cell_x", "cell_y", "party_id", "n_cells", "votes")


def aggregate_district_results(staged_df: DataFrame, shapes_df: DataFrame) -> DataFrame:
    """Aggregate population, area, stations and votes per four-digit postcode district."""
    district = substring("postcode", 1, DISTRICT_DIGITS).alias("district")
    return (
        measure_postcodes(shapes_df)
        .withColumn("is_feature", lit(True))
        .unionByName(
            aggregate_postcode_votes(staged_df, "bureau_id"), allowMissingColumns=True
        )
        .groupBy(district)
        .agg(
            count("is_feature").alias("n_postcodes"),
            sum_or_zero("population", where=col("population") >= 0).alias("population"),
            sum_or_zero("area_m2").alias("area_m2"),
            count_distinct("bureau_id").alias("n_stations"),
            sum_or_zero("votes").alias("votes"),
        )
        .filter(isnotnull("district"))
        .withColumn("votes_per_inhabitant", try_divide("votes", "population"))
    )


def compute_station_distances(staged_df: DataFrame, shapes_df: DataFrame) -> DataFrame:
    """Compute the distance from each postcode feature to the nearest one with a polling station."""
    features_df = materialize(
        compute_shape_metrics(shapes_df).selectExpr(
            "fid", "postcode", "x_centroid AS x", "y_centroid AS y"
        ),
        "centroids",
    )
    sites_df = features_df.join(
        get_station_postcodes(staged_df), "postcode", "left_semi"
    )
    return compute_nearest_distance(features_df, sites_df).withColumnRenamed(
        "distance", "distance_m"
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(weight * value) / F.sum(weight)
