"""Near-duplicate text detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints differ in at most r bits if and only if flipping at most r/2 bits of each can make
them equal. Each distinct fingerprint therefore emits all variants in that Hamming ball (2,081 for
r = 4), and a shuffle co-locates equal variants. There are no false negatives.

The shuffle key is a parity hash of the variant. Because the hash is linear, a fingerprint's
variants fall into buckets that share a key. Each bucket is shuffled as a single row and expanded
by the receiving task.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyard.llm.arrays import concat_ranges, run_offsets
from tallyard.llm.batches import (
    split_ranges_by_size,
    map_texts,
    align_batches_to_groups,
)
from tallyard.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_spanning_stars,
)
from tallyard.llm.skew import salted_join, with_salted_group_aggregates
from tallyard.scratch import materialize

HASH_SEED = 42
VARIANTS_PER_KEY = 250_000
MIN_KEY_BITS = 10
_SHINGLES_PER_CHUNK = 65_535
_BATCH_BYTES = 4 * 2**20


def simhash_fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, counting repeated shingles.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Null and blank texts have fingerprint zero, and
    tied bits are set to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return map_texts(text, fingerprint_batch, "long", _BATCH_BYTES)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (doc_id, text).

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    minimum non-null doc_id in the connected component. Blank texts are treated like any other.
    Duplicate rows are preserved and other columns are ignored.
    """
    doc_fingerprints, groups = _group_by_fingerprint(docs, shingle_words, max_distance)
    min_doc_id = F.min("first.doc_id")
    labels = with_salted_group_aggregates(
        groups, "root", "fingerprint", component_id=min_doc_id
    )
    labelled = salted_join(doc_fingerprints, labels, ["fingerprint"], "doc_id")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the full row with the smallest doc_id (nulls last) in each near-duplicate group."""
    _, groups = _group_by_fingerprint(docs, shingle_words, max_distance)
    representatives = groups.groupBy("root").agg(F.min("first").alias("first"))
    join_keys = ["id_digest", "digest"]
    keyed_docs = docs.select(xxhash64("doc_id"), xxhash64("text"), struct("*")).toDF(
        *join_keys, "row"
    )
    representative_keys = representatives.select(
        xxhash64("first.doc_id"), "first.digest"
    ).toDF(*join_keys)
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        xxhash64(col("row").cast("string"))
    )
    matched = keyed_docs.join(representative_keys, join_keys, "left_semi")
    return (
        matched.withColumn("nth", row_number().over(dedup_window))
        .filter("nth = 1")
        .select("row.*")
    )


def find_hamming_edges(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Return verified edges connecting the distinct `fingerprint` values within `max_distance`.

    Not every such pair is emitted, but the edges yield the same connected components.
    """
    flip_masks = _bit_flip_masks((max_distance + 1) // 2)
    n_variants = fingerprints.count() * len(flip_masks)
    key_bits = max(MIN_KEY_BITS, (n_variants // VARIANTS_PER_KEY).bit_length())
    flip_masks = flip_masks[np.argsort(_xor_fold(flip_masks, key_bits), kind="stable")]
    bucket_offsets = run_offsets(_xor_fold(flip_masks, key_bits))
    key_deltas = _xor_fold(flip_masks[bucket_offsets[:-1]], key_bits)

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "key"):
            keys, batch_fingerprints = (
                column.to_numpy().view(np.uint64) for column in batch.columns
            )
            bucket_ids = np.searchsorted(
                key_deltas, keys ^ _xor_fold(batch_fingerprints, key_bits)
            )
            sizes = np.diff(bucket_offsets)[bucket_ids]
            key_offsets = run_offsets(keys)
            variant_counts = np.add.reduceat(sizes, key_offsets[:-1])
            for start, stop in split_ranges_by_size(variant_counts, VARIANTS_PER_KEY):
                rows = slice(key_offsets[start], key_offsets[stop])
                sources = np.repeat(batch_fingerprints[rows], sizes[rows])
                variants = (
                    sources
                    ^ flip_masks[
                        concat_ranges(bucket_offsets[bucket_ids[rows]], sizes[rows])
                    ]
                )
                endpoints = _find_candidate_pairs(variants, sources, max_distance)
                star_edges = compute_spanning_stars(
                    *(nodes.view(np.int64) for nodes in endpoints)
                )
                yield pa.record_batch(list(star_edges), names=["node", "root"])

    slices = [shiftrightunsigned("fingerprint", bit) for bit in range(0, 64, key_bits)]
    base_key = reduce(lambda left, right: left.bitwiseXOR(right), slices).bitwiseAND(
        2**key_bits - 1
    )
    keyed = fingerprints.select(
        "fingerprint",
        base_key.alias("key"),
        explode(lit(key_deltas.astype(np.int64))).alias("by"),
    ).select(col("key").bitwiseXOR(col("by")).alias("key"), "fingerprint")
    return (
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(emit_edges, EDGE_SCHEMA)
    )


def _document_key() -> Column:
    """Build a key that sorts by id and distinguishes documents with null or duplicate ids."""
    has_no_id = isnull("doc_id").alias("has_no_id")
    return struct(
        has_no_id, col("doc_id").alias("doc_id"), xxhash64("text").alias("digest")
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's first document and component root."""
    doc_fingerprints = docs.select(
        _document_key().alias("id"),
        simhash_fingerprint("text", shingle_words).alias("value"),
    )
    doc_fingerprints = materialize(
        doc_fingerprints.toDF("identity", "fingerprint"), "fingerprints"
    )
    distinct = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("identity").alias("first")
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    roots = connected_components(find_hamming_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    groups = distinct.join(roots, "fingerprint", "left")
    groups = materialize(
        groups.withColumn("root", coalesce("root", "fingerprint")), "groups"
    )
    return doc_fingerprints.select("identity.doc_id", "fingerprint"), groups


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most `radius` bits set."""
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(64), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    """Split each value into slices of `bits` bits and XOR them together."""
    slices = (values >> start for start in range(0, 64, bits))
    return reduce(np.bitwise_xor, slices) & np.uint64(2**bits - 1)


def _find_candidate_pairs(
    variants: np.ndarray, sources: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair the fingerprints that share a variant with one leader instead of emitting all pairs.

    `sources` holds the fingerprint that produced each variant.

    If `max_distance` is even, all fingerprints sharing a variant are within range, and the smallest
    is the leader. A pair collides at several variants and is kept only at its midpoint. If a
    smaller fingerprint is the leader there, both are within range of it, so by induction they are
    connected through it.

    If `max_distance` is odd, the Hamming balls extend one bit too far. The fingerprint nearest to
    the variant is the leader, since it is within range of all the others if any two are.
    """
    order = np.argsort(variants)
    duplicate_positions = np.flatnonzero(np.diff(variants[order]) == 0)
    collision_indices = order[np.union1d(duplicate_positions, duplicate_positions + 1)]
    variants = variants[collision_indices]
    sources = sources[collision_indices]

    distance_rank = np.bitwise_count(variants ^ sources) * (max_distance % 2)
    sources = sources[np.lexsort((sources, distance_rank, variants))]
    variant_offsets = run_offsets(variants)
    leaders = np.repeat(sources[variant_offsets[:-1]], np.diff(variant_offsets))
    diff_bits = sources ^ leaders
    keep = (diff_bits != 0) & (np.bitwise_count(diff_bits) <= max_distance)
    if max_distance % 2 == 0:
        for _ in range(max_distance // 2):
            diff_bits &= diff_bits - np.uint64(1)
        keep &= variants == leaders ^ diff_bits
    return sources[keep], leaders[keep]
