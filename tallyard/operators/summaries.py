"""Custom aggregations with small matrix-valued state, for which Spark SQL has no built-ins."""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import dumps, loads
from pyspark.sql import DataFrame

Summary = TypeVar("Summary")

# Upper bound on the partial summaries collected to the driver, regardless of input size.
N_MERGE_TASKS = 4


def tree_aggregate(
    df: DataFrame,
    summarise_batch: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Aggregate `df` in a single pass without shuffling its rows, or return None if it is empty.

    Each task merges its per-batch summaries, and a few tasks then merge those partial results.
    The size of a summary must therefore be independent of the row count.
    """

    def merge_and_serialize(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        first = next(summaries, None)
        if first is not None:
            yield pa.record_batch({"partial": [dumps(reduce(merge, summaries, first))]})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            summarise_batch(batch) for batch in batches if batch.num_rows
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            loads(blob.as_py()) for batch in batches for blob in batch["partial"]
        )

    partials = (
        df.mapInArrow(aggregate_partition, "partial binary")
        .repartition(N_MERGE_TASKS)
        # A fixed merge order keeps floating-point rounding deterministic across runs.
        .sortWithinPartitions("partial")
        .mapInArrow(merge_partials, "partial binary")
        .collect()
    )
    return reduce(merge, (loads(row.partial) for row in partials)) if partials else None


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
