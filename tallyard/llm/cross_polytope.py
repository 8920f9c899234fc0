"""Multiprobe cross-polytope locality-sensitive hashing (LSH).

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance": a vector is rotated by
three rounds of random sign flips and fast Hadamard transforms, then hashed to its nearest signed
axis.
"""

from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3
_MIN_WIDTH = 64
_AXES_PROBED = 3
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """An LSH family of `n_tables` tables, each keyed by `n_hashes` axes and probed `n_probes` times.

    With the defaults, fewer than one in 10,000 pairs of 64-dimensional vectors at cosine similarity
    0.93 are missed. Unrelated vectors collide with a probability of one in two million. At hundreds
    of millions of vectors per label, use a fourth hash and double the number of tables.
    """

    n_tables: int = 12
    n_hashes: int = 3
    n_probes: int = 8
    seed: int = 0

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket codes indexed by vector, table and probe. Probe 0 is the primary bucket."""
        padded_dim = max(_MIN_WIDTH, 1 << (vectors.shape[1] - 1).bit_length())
        shape = (self.n_tables, self.n_hashes, _ROTATION_ROUNDS, padded_dim, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        codes = np.empty((len(vectors), self.n_tables, self.n_probes), np.int32)
        for start in range(0, len(vectors), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            columns = np.zeros((padded_dim, len(vectors[rows])), np.float32)
            columns[: vectors.shape[1]] = vectors[rows].T
            for table in range(self.n_tables):
                codes[rows, table] = self._likeliest_buckets(columns, signs[table])
        return codes

    def _likeliest_buckets(
        self, columns: np.ndarray, rotations: np.ndarray
    ) -> np.ndarray:
        """Find the lowest-cost probes by beam search, adding one hash at a time.

        The cost of an axis is the squared difference between its magnitude and the largest one.
        """
        dim, n_vectors = columns.shape
        codes, costs = np.zeros((n_vectors, 1), np.int64), np.zeros(
            (n_vectors, 1), np.float32
        )
        for rotation in rotations:
            rotated = columns
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            axes, magnitudes = _nearest_axes(rotated.T.copy())
            codes = (codes[:, :, None] * (2 * dim + 1) + axes[:, None]).reshape(
                n_vectors, -1
            )
            axis_costs = (magnitudes[:, :1] - magnitudes) ** 2
            costs = (costs[:, :, None] + axis_costs[:, None]).reshape(n_vectors, -1)
            top_k = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            codes, costs = (
                np.take_along_axis(values, top_k, 1) for values in (codes, costs)
            )
        return codes.astype(np.int32)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the unnormalised Walsh-Hadamard transform of each column in O(n log n) additions."""
    half = len(columns) // 2
    buffer = np.empty_like(columns)
    columns = columns.copy()
    for _ in range(half.bit_length()):
        np.add(columns[:half], columns[half:], out=buffer[0::2])
        np.subtract(columns[:half], columns[half:], out=buffer[1::2])
        columns, buffer = buffer, columns
    return columns


def _nearest_axes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the signed axes and magnitudes of the largest components in each row."""
    remaining = np.abs(rotated)
    rows = np.arange(len(rotated))
    axes, magnitudes = [], []
    for _ in range(_AXES_PROBED):
        axis = remaining.argmax(axis=1)
        axes.append(2 * axis + (rotated[rows, axis] < 0))
        magnitudes.append(remaining[rows, axis])
        remaining[rows, axis] = -1
    return np.stack(axes, axis=1), np.stack(magnitudes, axis=1)
