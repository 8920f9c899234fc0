"""Streaming file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyard.sources.folders import BINARY_FILE_SCHEMA, decode_text_files
from tallyard.sources.store import COMMITS_DIR

# Limit the files per micro-batch, so that a failure during a backlog loses at most one batch.
PARQUET_FILES_PER_BATCH = 1000
COUNT_FILES_PER_BATCH = 100_000

# By default Spark ignores files a week older than the newest one. Accept late files of any age.
_UNLIMITED_FILE_AGE = "36500d"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int = PARQUET_FILES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet table from a single file or a directory that receives new files."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # The file source rejects a path to a single file, but accepts a glob that matches only it.
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent or '.'}/{{{name}}}")
    )


def stream_delivery_files(
    spark: SparkSession, directory: str, files_per_batch: int = COUNT_FILES_PER_BATCH
) -> DataFrame:
    """Stream the `path`, `received_at` and `content` of each file in a delivery directory."""
    reader = (
        _create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
    )
    return decode_text_files(
        reader.option("recursiveFileLookup", True).load(directory), directory
    )


def stream_commits(spark: SparkSession, location: str) -> DataFrame:
    """Stream the `version` of each commit to a table store, whose data files may be incomplete."""
    reader = _create_stream_reader(spark, files_per_batch=None).option(
        "pathGlobFilter", "*.json"
    )
    return reader.schema("version bigint").json(f"{location}/{COMMITS_DIR}")


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
