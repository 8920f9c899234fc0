"""Covariance and principal components of a vector column."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyard.operators.summaries import to_matrix, tree_aggregate

# Eigenvalues below this fraction of the trace are treated as floating-point noise.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Moments:
    """The vector count and scatter matrix (summed outer products of deviations from the mean).

    The row and column of a constant feature are exactly zero.
    """

    count: int
    scatter: np.ndarray

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for constant features."""
        scale = np.sqrt(np.diag(self.scatter))
        scale = np.where(scale > 0, scale, np.nan)
        return np.clip(self.scatter / np.outer(scale, scale), -1, 1)

    def components(self) -> list[tuple[float, np.ndarray]]:
        """Return (explained variance ratio, unit eigenvector) per component, largest first.

        Zero-variance components are omitted. Each eigenvector's sign is chosen so that its first
        entry of largest magnitude is positive.
        """
        trace = np.trace(self.scatter)
        eigenvalues, eigenvectors = np.linalg.eigh(self.scatter)
        components = []
        for eigenvalue, eigenvector in zip(eigenvalues[::-1], eigenvectors.T[::-1]):
            if eigenvalue > _EPSILON * trace:
                magnitudes = np.abs(eigenvector)
                max_index = np.argmax(magnitudes >= magnitudes.max() - _EPSILON)
                components.append(
                    (
                        float(eigenvalue / trace),
                        eigenvector * np.sign(eigenvector[max_index]),
                    )
                )
        return components


def compute_vector_moments(df: DataFrame, vector_col: str, n_features: int) -> Moments:
    """Compute the moments of the arrays of length `n_features` in `vector_col` in one pass.

    Partial results are centred and merged by the pairwise update of Chan, Golub and LeVeque, which
    avoids the catastrophic cancellation of raw sums of squares.
    """
    summary = tree_aggregate(
        df.select(vector_col), _compute_batch_moments, _merge_moments
    )
    if summary is None:
        return Moments(0, np.zeros((n_features, n_features)))
    count, _, scatter, min_values, max_values = summary
    has_variance = min_values < max_values
    return Moments(count, scatter * np.outer(has_variance, has_variance))


def _compute_batch_moments(batch: pa.RecordBatch) -> tuple:
    matrix = to_matrix(batch.column(0))
    mean = matrix.mean(axis=0)
    centred = matrix - mean
    return (
        len(matrix),
        mean,
        centred.T @ centred,
        matrix.min(axis=0),
        matrix.max(axis=0),
    )


def _merge_moments(first: tuple, second: tuple) -> tuple:
    (n, m), (mean, other_mean), scatters, minima, maxima = zip(first, second)
    delta = other_mean - mean
    scatter = sum(scatters) + np.outer(delta, delta) * (n * m / (n + m))
    return (
        n + m,
        mean + delta * (m / (n + m)),
        scatter,
        np.minimum(*minima),
        np.maximum(*maxima),
    )
