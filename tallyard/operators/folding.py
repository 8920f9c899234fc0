"""Collapse rows with equal keys into one, so that joins and shuffles process those keys once."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct

ROWS_PER_BATCH = 500_000
_COLLAPSED_COLUMN = "_folded"


def collapse_rows(
    df: DataFrame, value_cols: Sequence[str], batch_size: int = ROWS_PER_BATCH
) -> DataFrame:
    """Collapse rows within a batch that differ only in `value_cols` into a single row.

    Each task processes about `batch_size` rows at a time, whereas `collect_list` would sort its
    whole partition. `expand_rows` restores the rows for any input order; the order only affects
    how much the row count is reduced.
    """
    key_cols = [column for column in df.columns if column not in value_cols]

    def collapse_batches(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        batch = pa.concat_batches(buffer)
        indexed = pa.table(batch.select(key_cols)).append_column(
            _COLLAPSED_COLUMN, [np.arange(len(batch))]
        )
        groups = indexed.group_by(key_cols, use_threads=False).aggregate(
            [(_COLLAPSED_COLUMN, "list")]
        )
        row_indices = groups[f"{_COLLAPSED_COLUMN}_list"].combine_chunks()
        value_structs = (
            batch.select(list(value_cols)).to_struct_array().take(row_indices.values)
        )
        value_lists = pa.ListArray.from_arrays(row_indices.offsets, value_structs)
        return (
            groups.select(key_cols)
            .append_column(_COLLAPSED_COLUMN, value_lists)
            .to_batches()
        )

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= batch_size:
                yield from collapse_batches(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield from collapse_batches(buffer)

    schema = df.select(
        *key_cols, array(struct(*value_cols)).alias(_COLLAPSED_COLUMN)
    ).schema
    return df.mapInArrow(collapse_partition, schema.toNullable())


def expand_rows(collapsed_df: DataFrame) -> DataFrame:
    """Restore the rows passed to `collapse_rows`, keeping any columns added since."""
    return collapsed_df.select("*", inline(_COLLAPSED_COLUMN)).drop(_COLLAPSED_COLUMN)
