"""Streaming ingestion of count files into the staging area."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyard.ingest.recounts import Preference, upsert_counts
from tallyard.sources.staging import StagingArea
from tallyard.sources.store import TableStore
from tallyard.streaming.sinks import CommitMetadata, start_stream


def start(
    files_df: DataFrame,
    staging_path: str,
    interval: str | None = None,
    prefer: Preference = "earliest",
) -> StreamingQuery:
    """Start a stream that stages each municipality's earliest valid file and logs all files.

    If an earlier file is processed out of order, it replaces the one already staged. With
    `prefer="latest"`, recounts replace earlier counts instead.
    """

    def write_batch(
        batch_df: DataFrame, store: TableStore, notes: CommitMetadata
    ) -> None:
        upsert_counts(batch_df, StagingArea(store.spark, store.location), prefer, notes)

    return start_stream(files_df, staging_path, write_batch, interval)
