"""Run the streaming jobs to completion on an input directory, writing to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallyard import schemas
from tallyard.functions.numeric import null_to_zero
from tallyard.ingest.queries import create_scratch_staging
from tallyard.ingest.summaries import summarize_shards
from tallyard.operators.tables import repartition_scan
from tallyard.scratch import new_scratch_path
from tallyard.sources import dataset
from tallyard.sources.staging import StagingArea
from tallyard.streaming import count_ingest, party_totals, progress, station_totals
from tallyard.streaming.sources import stream_parquet


def stream_count_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming files once per municipality and summarise each newly staged file."""
    initial_staging = create_scratch_staging(spark, data_dir)
    count_ingest.start(
        _stream_count_files(spark, data_dir), initial_staging.location
    ).awaitTermination()
    return (
        summarize_shards(
            StagingArea(spark, initial_staging.location), after=initial_staging.position
        )
        .filter(isnotnull("path"))
        .select(
            "gemeente_id",
            "path",
            "received_at",
            "n_rows",
            null_to_zero("votes").alias("votes"),
        )
    )


def stream_party_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national party totals after processing every municipality's latest count."""
    location = new_scratch_path(spark, "totals")
    staged_df = dataset.staged_votes(spark, data_dir)
    party_totals.start(
        _stream_count_files(spark, data_dir), staged_df, location
    ).awaitTermination()
    return party_totals.read(spark, location)


def stream_reporting_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of files, stations and votes received per hour."""
    location = new_scratch_path(spark, "progress")
    progress.start(_stream_count_files(spark, data_dir), location).awaitTermination()
    return progress.read(spark, location)


def stream_station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's vote total and leading party after processing all vote rows."""
    location = new_scratch_path(spark, "stations")
    path = dataset.get_table_path(data_dir, "staged_votes")
    votes_df = stream_parquet(spark, path, schemas.STAGED_VOTES)
    station_totals.start(votes_df, location).awaitTermination()
    return station_totals.read(spark, location)


def _stream_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    path = dataset.get_table_path(data_dir, "count_files")
    backlog_df = spark.read.schema(schemas.COUNT_FILES).parquet(path)
    return repartition_scan(
        stream_parquet(spark, path, schemas.COUNT_FILES), sized_like=backlog_df
    )
