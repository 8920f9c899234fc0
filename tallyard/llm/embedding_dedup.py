"""Near-duplicate embedding detection: cross-polytope LSH candidates, verified by exact cosine.

Only ids are bucketed, and vectors are joined in just for buckets that contain a candidate pair.
Large buckets are split into tiles of bounded size. A tile counts a pair only in the first bucket
where the two collide, and emits counts and a spanning forest, so pairs are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from tallyard.llm.arrays import to_list_array, flatten_lists, run_offsets
from tallyard.llm.batches import align_batches_to_groups
from tallyard.llm.components import connected_components
from tallyard.llm.cross_polytope import CrossPolytopeLSH
from tallyard.llm.skew import salted_join, with_salted_group_aggregates
from tallyard.llm.vectors import deduplicate_vectors, to_padded_matrix
from tallyard.operators.regions import find_connected_components
from tallyard.scratch import materialize

TILE_SIZE = 512
_PAIRS_PER_BATCH = 200_000


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    lsh: CrossPolytopeLSH = CrossPolytopeLSH(),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Cluster near-duplicates in `embeddings` (vec_id, embedding, label).

    Returns `vec_id`, `n_links`, `component_id` and `kept`. Two vectors match if their labels are
    equal and their double-precision cosine similarity is at least `min_cosine`. `n_links` counts
    direct matches, `component_id` is the minimum id in the connected component, and the vector with
    that id is `kept`. Exact duplicates always match; recall for other pairs depends on `lsh`.

    A vector never matches if its label is null, or if it is null, zero or contains a null or
    non-finite component. Shorter vectors are zero-padded. The output has one row per id: null ids
    are dropped, and duplicate ids keep the greatest vector. Other columns are ignored.
    """
    rows = deduplicate_vectors(embeddings, label=col("label"))
    is_valid = col("vector").isNotNull() & col("label").isNotNull()
    hashes = [
        xxhash64("label", "vector").alias("long"),
        F.hash("label", "vector").alias("short"),
    ]
    rows = materialize(
        rows.withColumn("digest", when(is_valid, struct(*hashes))), "vectors"
    )
    dim = rows.agg(F.max(array_size("vector"))).first()[0] or 1

    def compute_probes(vectors: pa.Array) -> pa.Array:
        codes = lsh.probes(_to_normalized_matrix(vectors, dim))
        return to_list_array(np.arange(len(codes) + 1) * codes[0].size, codes.ravel())

    nodes = materialize(
        rows.filter(is_valid)
        .groupBy("digest", "label", "vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        .withColumn("probes", arrow_udf(compute_probes, "array<int>")("vector")),
        "distinct-vectors",
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in align_batches_to_groups(batches, "tile"):
            yield _find_edges_in_tiles(tiles, dim, min_cosine, lsh.n_tables)

    tiles = _assign_tiles(nodes, lsh, tile_side).join(
        nodes.drop("digest", "label"), "node"
    )
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    edges = materialize(
        tiles.mapInArrow(verify_candidates, "node long, root long, n long"), "verified"
    )

    clusters = (
        nodes.join(edges.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
        .join(connected_components(edges.select("node", "root")), "node", "left")
        .select(
            "digest",
            (coalesce("n", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
    )
    component_id = coalesce("root", "vec_id")
    return salted_join(
        rows, clusters.filter("n_links > 0"), ["digest"], "vec_id"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _assign_tiles(nodes: DataFrame, lsh: CrossPolytopeLSH, tile_side: int) -> DataFrame:
    """Hash-partition each bucket into slices. A tile is a pair of slices, one on each `side`."""
    probes = nodes.select("node", "label", posexplode("probes").alias("place", "code"))
    table = floor(col("place") / lsh.n_probes)
    members = probes.select(
        "node", "place", xxhash64("label", table, "code").alias("bucket")
    ).withColumn("at_home", col("place") % lsh.n_probes == 0)
    candidates = with_salted_group_aggregates(
        members, "bucket", "node", n_members=count("*"), is_a_home=F.max("at_home")
    ).filter("n_members > 1 and is_a_home")
    n_slices = ceil(col("n_members") / tile_side)
    sliced = candidates.withColumn("own", pmod(xxhash64("node", "bucket"), n_slices))
    sliced = sliced.withColumn("other", explode(sequence(lit(0), n_slices - 1)))
    return sliced.select(
        "node",
        xxhash64("bucket", least("own", "other"), greatest("own", "other")).alias(
            "tile"
        ),
        signum(col("own") - col("other")).cast("byte").alias("side"),
        table.alias("table"),
        "at_home",
    )


def _to_normalized_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = to_padded_matrix(vectors, dim)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_edges_in_tiles(
    tiles: pa.RecordBatch, dim: int, min_cosine: float, n_tables: int
) -> pa.RecordBatch:
    """Return the match count and local component root of each node with a match in these tiles."""
    nodes, node_idx = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    probes = flatten_lists(tiles["probes"]).reshape(len(tiles), n_tables, -1)
    table = tiles["table"].to_numpy()
    copies = tiles["copies"].to_numpy()
    counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for indexed, query in _find_similar_pairs(tiles, dim, min_cosine):
        indexed, query = _deduplicate_pairs(indexed, query, probes, table, node_idx)
        np.add.at(counts, node_idx[indexed], copies[query])
        np.add.at(counts, node_idx[query], copies[indexed])
        edges = roots[node_idx[np.stack([indexed, query], axis=1)]]
        roots = find_connected_components(
            len(nodes), edges[edges[:, 0] != edges[:, 1]]
        )[roots]
    result = pa.record_batch({"node": nodes, "root": nodes[roots], "n": counts})
    return result.filter(counts > 0)


def _find_similar_pairs(
    tiles: pa.RecordBatch, dim: int, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield index pairs of a row in its primary bucket and a similar row on the tile's other side."""
    unit_vectors = _to_normalized_matrix(tiles["vector"], dim)
    side = tiles["side"].to_numpy()
    is_primary = tiles["at_home"].to_numpy(zero_copy_only=False)
    offsets = run_offsets(tiles["tile"].to_numpy()).tolist()
    buffered, n_buffered = [], 0
    for start, stop in zip(offsets, offsets[1:]):
        primary_rows = start + np.flatnonzero(is_primary[start:stop])
        is_similar = (
            unit_vectors[primary_rows] @ unit_vectors[start:stop].T >= min_cosine
        )
        indexed, query = np.nonzero(
            is_similar & (side[primary_rows, None] == -side[start:stop])
        )
        buffered.append(np.array([primary_rows[indexed], start + query]))
        n_buffered += len(indexed)
        if n_buffered >= _PAIRS_PER_BATCH or stop == len(tiles):
            yield np.concatenate(buffered, axis=1)
            buffered, n_buffered = [], 0


def _deduplicate_pairs(
    indexed: np.ndarray,
    query: np.ndarray,
    probes: np.ndarray,
    table: np.ndarray,
    node_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep each pair only in the first table where either node probes the other's primary bucket.

    If both do, keep it in the primary bucket of the smaller node.
    """

    def collides(
        source: np.ndarray, target: np.ndarray, table_idx: np.ndarray | int
    ) -> np.ndarray:
        return (probes[source, table_idx] == probes[target, table_idx, :1]).any(axis=1)

    for prev_table in range(probes.shape[1] - 1):
        # Most similar pairs share a primary bucket, which is much cheaper to check.
        primary_bucket = probes[:, prev_table, 0].copy()
        is_exempt = table <= prev_table
        keep = is_exempt[indexed] | (primary_bucket[indexed] != primary_bucket[query])
        indexed, query = indexed[keep], query[keep]
    for prev_table in range(probes.shape[1] - 1):
        later_pairs = np.flatnonzero(table[indexed] > prev_table)
        left = indexed[later_pairs]
        right = query[later_pairs]
        duplicates = later_pairs[
            collides(left, right, prev_table) | collides(right, left, prev_table)
        ]
        indexed = np.delete(indexed, duplicates)
        query = np.delete(query, duplicates)
    is_canonical = (node_idx[indexed] < node_idx[query]) | ~collides(
        indexed, query, table[indexed]
    )
    return indexed[is_canonical], query[is_canonical]
