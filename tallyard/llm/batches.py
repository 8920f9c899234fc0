"""Helpers for processing Arrow batches in Python with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, data: Any, factory: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Broadcast `data` and return a getter that calls `factory` on it once per Python worker.

    `data` must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_create


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, and null with the empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes sum to at most `max_size`.

    An oversized item gets its own range.
    """
    cumulative_sizes = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes, cumulative_sizes[start] + max_size, "right"
                )
            )
            - 1,
        )
        yield start, stop
        start = stop


def batch_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`. An oversized text gets its own slice."""
    for start, stop in split_ranges_by_size(
        pc.binary_length(texts).to_numpy(), max_bytes
    ):
        yield texts[start:stop]


def map_texts(
    text: Column | str,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int,
) -> Column:
    """Compute one value per text, in batches of similar byte size even if lengths are skewed."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(batch_fn, batch_by_bytes(texts, batch_bytes))
            pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so the optimizer does not duplicate the call in every filter
    # and projection that uses its result.
    return arrow_udf(process_batches, result_type).asNondeterministic()(
        sanitize_utf8(text)
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric column `key` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
