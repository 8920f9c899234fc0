"""MinHash LSH banding for batches of texts. Near-duplicates match on all hashes of at least one band."""

from itertools import islice

import numpy as np
import pyarrow as pa

from tallyard.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
)
from tallyard.llm.batches import batch_by_bytes
from tallyard.llm.grams import hashed_grams

BANDS = 24
HASHES_PER_BAND = 3
# Both limits keep the working arrays within the CPU cache.
_BYTES_PER_BATCH = 2**16
_SHINGLES_PER_BATCH = 2**14

_SEEDS = splitmix64(np.arange(BANDS * HASHES_PER_BAND, dtype=np.uint64))


def minhash_bands(texts: pa.Array, group_ids: np.ndarray) -> pa.ListArray:
    """Compute LSH band hashes from each text's word bigrams and trigrams.

    Bands only match within the same group. A text with fewer than two words has no bands.
    """
    signatures = np.full((len(_SEEDS), len(texts)), np.iinfo(np.uint64).max, np.uint64)
    has_shingles = np.zeros(len(texts), bool)
    batch_offset = 0
    for batch in batch_by_bytes(texts, _BYTES_PER_BATCH):
        for text_indices, hashes in islice(hashed_grams(batch), 1, 3):
            for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
                chunk = slice(start, start + _SHINGLES_PER_BATCH)
                run_starts = run_offsets(text_indices[chunk])[:-1]
                rows = batch_offset + text_indices[chunk][run_starts]
                minhashes = _compute_minhashes(
                    hashes[chunk].view(np.uint64), run_starts
                )
                signatures[:, rows] = np.minimum(signatures[:, rows], minhashes)
                has_shingles[rows] = True
        batch_offset += len(batch)
    band_sums = (
        splitmix64(signatures).reshape(BANDS, HASHES_PER_BAND, len(texts)).sum(axis=1)
    )
    bands = (band_sums.view(np.int64) ^ group_ids).T
    return to_list_array(
        lengths_to_offsets(BANDS * has_shingles), bands[has_shingles].ravel()
    )


def _compute_minhashes(shingles: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return the minimum `splitmix64(shingle ^ seed)` for each seed and each run of shingles.

    `splitmix64` is inlined and computed in place, since allocating arrays would cost more than the
    arithmetic. Its first step distributes over XOR, so it is computed once for all seeds.
    """
    shingles = shingles ^ (shingles >> 30)
    seeds = _SEEDS ^ (_SEEDS >> 30)
    values, shifted = np.empty((2, HASHES_PER_BAND, len(shingles)), np.uint64)
    minhashes = []
    for band_seeds in seeds.reshape(BANDS, HASHES_PER_BAND, 1):
        np.bitwise_xor(shingles, band_seeds, out=values)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        values ^= np.right_shift(values, 27, out=shifted)
        values *= np.uint64(0x94D049BB133111EB)
        values ^= np.right_shift(values, 31, out=shifted)
        minhashes.append(np.minimum.reduceat(values, run_starts, axis=1))
    return np.concatenate(minhashes)
