"""Exactly-once streaming sink for stored tables.

The batch ID is committed atomically with the batch's rows. If a job stops after that commit but
before Spark checkpoints it, the batch is replayed on restart and the duplicate write is skipped.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyard.sources.store import TableStore

CommitMetadata = Mapping[str, Any]


def start_stream(
    stream_df: DataFrame,
    location: str,
    write_batch: Callable[[DataFrame, TableStore, CommitMetadata], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to `write_batch`.

    `write_batch` must commit the metadata it receives. Without a trigger `interval`, such as
    "1 minute", the query processes the available data and stops. Restarting it with the same
    location resumes from the checkpoint.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        # The micro-batch session has adaptive query execution disabled, so use the caller's.
        store = TableStore(stream_df.sparkSession, location)
        if batch_id > store.notes.get("batch", -1):
            write_batch(batch_df, store, {"batch": batch_id})
        else:
            # A replayed batch must still be computed for Spark's aggregation state to advance.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{location}/_stream")
        .trigger(**trigger)
        .foreachBatch(write_batch_idempotently)
        .start()
    )
