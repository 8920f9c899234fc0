"""Hourly counts of incoming files, stations and votes.

Streaming aggregations do not support exact distinct counts, so state is kept per hour and
municipality and rolled up on read. There is no watermark: late files always count in their hour.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, size, when, window
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.numeric import sum_or_zero
from tallyard.sources import count_xml
from tallyard.sources.store import TableStore
from tallyard.streaming.sinks import CommitMetadata, start_stream

ARRIVALS_TABLE = "arrivals"
KEY_COLUMNS = ("hour_start", "gemeente_id")


def start(
    files_df: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start updating the hourly counts at `location`. Rejected files get a null `gemeente_id`."""
    is_valid = isnull("reason")
    stations = col("stations")
    votes = count_xml.sum_candidate_votes(
        count_xml.extract_candidate_selections(stations)
    )
    arrivals_df = (
        count_xml.parse_documents(files_df.filter(count_xml.is_count_file()))
        .withColumn("hour_start", window("received_at", "1 hour")["start"])
        .withColumn("gemeente_id", when(is_valid, col("gemeente_id")))
        .groupBy(*KEY_COLUMNS)
        .agg(
            count("*").alias("n_files"),
            sum_or_zero(size(stations), where=is_valid).alias("n_stations"),
            sum_or_zero(votes, where=is_valid).alias("votes"),
        )
    )
    return start_stream(arrivals_df, location, _write_batch, interval)


def read(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per UTC hour in which a count file arrived."""
    return (
        TableStore(spark, location)
        .read_latest(ARRIVALS_TABLE, *KEY_COLUMNS)
        .groupBy("hour_start")
        .agg(
            F.sum("n_files").alias("n_files"),
            sum_or_zero("n_files", where=isnull("gemeente_id")).alias("n_rejected"),
            count("gemeente_id").alias("n_municipalities"),
            F.sum("n_stations").alias("n_stations"),
            F.sum("votes").alias("votes"),
        )
    )


def _write_batch(batch: DataFrame, store: TableStore, notes: CommitMetadata) -> None:
    store.commit(append={ARRIVALS_TABLE: batch}, notes=notes)
    store.compact(ARRIVALS_TABLE, *KEY_COLUMNS)
