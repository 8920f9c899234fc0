"""Test batched MinHash band hashing against a per-text reference implementation."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from tallyard.llm import minhash
from tallyard.llm.arrays import splitmix64
from tallyard.llm.grams import hashed_grams
from tests.llm.support import generate_text


def reference_band_hashes(text: str, group: int) -> list[int]:
    _, bigrams, trigrams, *_ = (hashes for _, hashes in hashed_grams(pa.array([text])))
    shingles = np.concatenate([bigrams, trigrams]).view(np.uint64)
    if not len(shingles):
        return []
    seeds = splitmix64(np.arange(72, dtype=np.uint64))
    signature = np.array([splitmix64(shingles ^ seed).min() for seed in seeds])
    return (
        splitmix64(signature).reshape(24, 3).sum(axis=1).view(np.int64) ^ group
    ).tolist()


def test_band_hashes_are_independent_of_batching():
    texts = [
        "",
        "one",
        "two words",
        "?!",
        "Straße STRASSE",
        "漢字語",
        generate_text(-1, 40_000),
        "",
    ]
    texts += [generate_text(i, 10 * i) for i in range(100)]
    groups = np.arange(len(texts)) % 5 - 2
    expected = list(map(reference_band_hashes, texts, groups))
    for batch_slice in (slice(None), slice(0), slice(2), slice(5, 60)):
        actual = minhash.minhash_bands(
            pa.array(texts)[batch_slice], groups[batch_slice]
        )
        assert actual.to_pylist() == expected[batch_slice]


def test_short_texts_are_hashed_in_one_batch(monkeypatch):
    hash_spy = Mock(wraps=hashed_grams)
    monkeypatch.setattr(minhash, "hashed_grams", hash_spy)
    texts = pa.array([generate_text(i, 50) for i in range(100)])
    assert len(minhash.minhash_bands(texts, np.zeros(100, np.int64))) == 100
    assert hash_spy.call_count == 1
