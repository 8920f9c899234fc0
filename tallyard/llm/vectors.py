"""Shared helpers for embedding operators: validation, deduplication and conversion to NumPy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, struct, when

from tallyard.llm.arrays import flatten_lists, list_lengths


def deduplicate_vectors(embeddings: DataFrame, **extra_columns: Column) -> DataFrame:
    """Deduplicate `embeddings` (vec_id, embedding) into `vec_id`, `vector` and `extra_columns`.

    `vector` is null if the embedding is null, empty or all zeros, or contains a null or non-finite
    component. Rows with a null id are dropped. For duplicate ids, the maximum row by `vector` and
    then `extra_columns` is kept.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    vector = when(is_valid, col("embedding")).alias("vector")
    row = struct(
        vector, *[column.alias(name) for name, column in extra_columns.items()]
    )
    grouped = embeddings.filter("vec_id is not null").groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return grouped.agg(F.max(row).alias("row")).select("vec_id", "row.*")


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Return a float64 matrix with one row per vector.

    Rows are zero-padded to the length of the longest vector or to `width`, whichever is greater.
    """
    lengths = list_lengths(vectors)
    width = max(width, lengths.max(initial=0))
    if (lengths == width).all():
        return flatten_lists(vectors).astype(np.float64).reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = flatten_lists(vectors)
    return matrix
