"""Readers for the six input tables, each stored as `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyard import schemas
from tallyard.operators.tables import repartition_scan


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contents of the delivery folder, one row per file."""
    return repartition_scan(
        _read_table(spark, data_dir, "count_files", schemas.COUNT_FILES)
    )


def staged_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the votes staged by earlier deliveries, one row per station, party and list position."""
    return _read_table(spark, data_dir, "staged_votes", schemas.STAGED_VOTES)


def candidate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of this election's candidate overview, one row per line."""
    return _read_table(spark, data_dir, "candidate_lists", schemas.CANDIDATE_LISTS)


def candidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate overviews of other elections, one row per CSV file."""
    return repartition_scan(
        _read_table(spark, data_dir, "candidate_files", schemas.CANDIDATE_FILES)
    )


def postcode_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the features of the postcode layer."""
    return _read_table(spark, data_dir, "postcode_shapes", schemas.POSTCODE_SHAPES)


def endorsed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full names of the candidates endorsed by a campaign."""
    return _read_table(spark, data_dir, "endorsed_names", schemas.ENDORSED_NAMES)


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(get_table_path(data_dir, table_name))
