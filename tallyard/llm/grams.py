"""Hashed word n-gram and skip-gram features for batches of texts."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyard.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
)

# Word offsets of each feature: unigrams, bigrams, trigrams, and bigrams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))

_IDEOGRAPHS = range(0x2E80, 0xA000)
_CHUNK_PATTERN = re.compile(r"(?s).{1,262144}\w*+")
_PREFILTER_BITS = 22


def hashed_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram pattern, yield the text indices and 64-bit hashes of all its occurrences.

    A word is a case-folded sequence of letters and digits, or a single ideograph.
    """
    casefolded = [text.casefold() for text in texts.to_pylist()]
    word_hashes, word_starts = _hash_words(" ".join(casefolded))
    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in casefolded]))
    text_idx = parent_indices(np.diff(np.searchsorted(word_starts, text_starts)))
    for pattern in NGRAM_OFFSETS:
        n_windows = max(0, len(word_hashes) - pattern[-1])
        hashes = word_hashes[:n_windows]
        for offset in pattern[1:]:
            hashes = (
                splitmix64(hashes + np.uint64(offset))
                ^ word_hashes[offset : offset + n_windows]
            )
        is_same_text = text_idx[:n_windows] == text_idx[pattern[-1] :]
        yield text_idx[:n_windows][is_same_text], hashes[is_same_text].view(np.int64)


class Vocabulary:
    """A sorted set of feature hashes, where each hash's position is its feature index."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[hashes & (2**_PREFILTER_BITS - 1)] = True

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, feature index) pairs found in `texts`."""
        pairs = []
        for text_idx, hashes in hashed_grams(texts):
            candidates = np.flatnonzero(self._sieve[hashes & (2**_PREFILTER_BITS - 1)])
            feature_idx = np.searchsorted(self._hashes[:-1], hashes[candidates])
            pairs.append(
                (text_idx[candidates] << 32 | feature_idx)[
                    self._hashes[feature_idx] == hashes[candidates]
                ]
            )
        pairs = np.sort(np.concatenate(pairs))
        return np.divmod(pairs[run_offsets(pairs)[:-1]], 2**32)


def _hash_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start offset of each word, processing the text in bounded chunks."""
    hashes = [np.zeros(0, np.uint64)]
    starts = [np.zeros(0, np.int64)]
    for chunk in _CHUNK_PATTERN.finditer(text):
        code_points = np.frombuffer(chunk[0].encode("utf-32-le"), np.uint32)
        is_alnum = np.strings.isalnum(code_points.view("U1"))
        is_joinable = is_alnum & (
            code_points - np.uint32(_IDEOGRAPHS.start) >= len(_IDEOGRAPHS)
        )
        is_continuation = np.concatenate([[False], is_joinable[1:] & is_joinable[:-1]])
        char_idx = np.flatnonzero(is_alnum)
        word_offsets = np.flatnonzero(~is_continuation[char_idx])
        char_keys = (
            concat_ranges(0, np.diff(word_offsets, append=len(char_idx))) << 21
            | code_points[char_idx]
        )
        hashes.append(
            np.add.reduceat(splitmix64(char_keys.view(np.uint64)), word_offsets)
        )
        starts.append(chunk.start() + char_idx[word_offsets])
    return np.concatenate(hashes), np.concatenate(starts)
