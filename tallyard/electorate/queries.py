"""Queries on the distribution of party shares across stations, over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from tallyard.electorate.profiles import StationProfiles
from tallyard.sources.dataset import staged_votes


def party_share_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of party shares across polling stations."""
    return StationProfiles.of(staged_votes(spark, data_dir)).correlations()


def party_share_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of station-level party shares."""
    return StationProfiles.of(staged_votes(spark, data_dir)).components()


def cluster_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group polling stations into five clusters by party shares."""
    return StationProfiles.of(staged_votes(spark, data_dir)).clusters()
