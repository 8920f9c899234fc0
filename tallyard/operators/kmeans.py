"""K-means with deterministic initialisation.

Spark ML only supports random initialisation, so its result depends on the partitioning and can be
a poor local optimum. This implementation starts from quantile bins along a given direction and
refines them with Lloyd's algorithm, using one pass over the rows per iteration and no shuffle.
"""

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, lit, percentile_approx, zip_with

from tallyard.operators.summaries import to_matrix, tree_aggregate

ClusterAssigner = Callable[[np.ndarray], np.ndarray]

# Distances to the cluster mean up to this threshold are treated as floating-point noise.
_DISTANCE_EPSILON = 1e-12


def cluster_vectors(
    df: DataFrame,
    vector_col: str,
    k: int,
    direction: np.ndarray,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add a zero-based `cluster` and the `distance` to its mean to a materialized, non-empty table.

    Iteration stops when at most a fraction `tolerance` of the rows would be reassigned.
    The result has fewer than `k` clusters only if there are fewer than `k` distinct vectors.
    """
    vectors = df.select(vector_col)
    assigner = _make_quantile_assigner(vectors, vector_col, k, direction)
    stats = _compute_cluster_stats(vectors, k, assigner, assigner)
    for iteration in count():
        non_empty = np.flatnonzero(stats["sizes"])
        means = stats["sums"] / np.maximum(stats["sizes"], 1)[:, None]
        centroids = means[non_empty]
        if len(non_empty) < k:
            distance, farthest = _find_farthest_vector(vectors, assigner, means)
            if distance > _DISTANCE_EPSILON:
                centroids = np.vstack([centroids, farthest])
        next_assigner = _make_nearest_centroid_assigner(centroids)
        next_stats = _compute_cluster_stats(vectors, k, next_assigner, assigner)
        max_reassigned = tolerance * stats["sizes"].sum() if iteration else 0
        if len(centroids) == len(non_empty) and next_stats["moved"] <= max_reassigned:
            return _assign_clusters(df, vector_col, assigner, means)
        assigner, stats = next_assigner, next_stats


def _make_quantile_assigner(
    vectors: DataFrame, vector_col: str, k: int, direction: np.ndarray
) -> ClusterAssigner:
    products = zip_with(
        vector_col, lit(direction.tolist()), lambda x, weight: x * weight
    )
    projection = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    probabilities = [(index + 1) / k for index in range(k)]
    bin_edges = vectors.agg(percentile_approx(projection, probabilities)).first()[0][
        :-1
    ]
    return lambda matrix: np.searchsorted(
        bin_edges, matrix @ direction - _DISTANCE_EPSILON
    )


def _make_nearest_centroid_assigner(centroids: np.ndarray) -> ClusterAssigner:
    return lambda matrix: np.argmin(
        [((matrix - c) ** 2).sum(axis=1) for c in centroids], axis=0
    )


def _compute_cluster_stats(
    vectors: DataFrame,
    k: int,
    assigner: ClusterAssigner,
    prev_assigner: ClusterAssigner,
) -> dict:
    """Return each cluster's size and vector sum, and the number of reassigned rows."""

    def summarise_batch(batch: pa.RecordBatch) -> dict:
        matrix = to_matrix(batch.column(0))
        clusters = assigner(matrix)
        return {
            "sizes": np.bincount(clusters, minlength=k),
            "sums": np.eye(k)[clusters].T @ matrix,
            "moved": np.count_nonzero(clusters != prev_assigner(matrix)),
        }

    return tree_aggregate(
        vectors, summarise_batch, lambda a, b: {key: a[key] + b[key] for key in a}
    )


def _find_farthest_vector(
    vectors: DataFrame, assigner: ClusterAssigner, means: np.ndarray
) -> tuple[float, list]:
    """Find the vector farthest from its cluster mean, used to reseed an empty cluster."""

    def find_batch_farthest(batch: pa.RecordBatch) -> tuple[float, list]:
        matrix = to_matrix(batch.column(0))
        distances = np.linalg.norm(matrix - means[assigner(matrix)], axis=1)
        return float(distances.max()), max(
            matrix[distances == distances.max()].tolist()
        )

    return tree_aggregate(vectors, find_batch_farthest, max)


def _assign_clusters(
    df: DataFrame, vector_col: str, assigner: ClusterAssigner, means: np.ndarray
) -> DataFrame:
    def assign_batch(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        clusters = assigner(matrix).astype(np.int32)
        distances = np.linalg.norm(matrix - means[clusters], axis=1)
        return pa.StructArray.from_arrays(
            [clusters, distances], ["cluster", "distance"]
        )

    assignment = arrow_udf(assign_batch, "struct<cluster:int,distance:double>")(
        vector_col
    )
    return df.withColumn("_placed", assignment).select(*df.columns, "_placed.*")
