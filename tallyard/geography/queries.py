"""Geospatial queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.geography import maps, surroundings
from tallyard.sources import dataset


def party_share_by_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party vote shares by the population density of the station's postcode."""
    return maps.compute_shares_by_density(*_load_inputs(spark, data_dir))


def party_vote_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geographic centre and spread of each party's votes."""
    return maps.compute_vote_centres(*_load_inputs(spark, data_dir))


def vote_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party votes aggregated to a one-kilometre grid."""
    return maps.build_vote_grid(*_load_inputs(spark, data_dir))


def party_strongholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected regions of the one-kilometre grid won by the same party."""
    return maps.find_strongholds(vote_map_grid(spark, data_dir))


def postcode_district_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations, votes, population and area per postcode district."""
    return maps.aggregate_district_results(*_load_inputs(spark, data_dir))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from each postcode to the nearest polling station."""
    return maps.compute_station_distances(*_load_inputs(spark, data_dir))


def postcode_party_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate party shares for each postcode from the polling stations within one kilometre."""
    return surroundings.estimate_party_shares(*_load_inputs(spark, data_dir))


def party_spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spatial autocorrelation (Moran's I) of each party's share by distance band."""
    return surroundings.compute_spatial_autocorrelation(*_load_inputs(spark, data_dir))


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return dataset.staged_votes(spark, data_dir), dataset.postcode_shapes(
        spark, data_dir
    )
