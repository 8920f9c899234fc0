"""Test nearest neighbour search and embedding deduplication against brute-force references."""

from collections import defaultdict

import numpy as np
import pytest

from tallyard.llm import neighbours, queries
from tallyard.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from tallyard.llm.embedding_dedup import find_near_duplicate_vectors
from tallyard.operators.tables import create_local_dataframe
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support.fixtures import get_data_set_path

SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    "NULL",
    "array()",
    "array(0, 0)",
    "array(1, NULL)",
    "array(1, float('nan'))",
]
INVALID_VECTORS += ["array(1, float('-inf'))"]


def with_invalid_vectors(spark, rows):
    """Build a DataFrame of `rows` plus invalid vectors (ids -1, -2, ...) that must never match."""
    values_sql = ", ".join(
        f"({-1 - i}, {vector}, 0)" for i, vector in enumerate(INVALID_VECTORS)
    )
    invalid_df = spark.sql(
        f"SELECT bigint(col1), CAST(col2 AS array<float>), col3 FROM VALUES {values_sql}"
    )
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA).union(invalid_df).coalesce(2)
    )


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_knn(vectors: dict, query_ids, k=20) -> list[tuple]:
    ids, rows = sorted(vectors), []
    matrix = np.array([vectors[vec_id] for vec_id in ids], float)
    for query_id in sorted(query_ids):
        scores = matrix @ np.array(vectors[query_id], float)
        top_k = [i for i in np.argsort(-scores, kind="stable") if ids[i] != query_id][
            :k
        ]
        rows += [(query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)]
    return rows


def test_corpus_search_meets_recall_target(spark):
    corpus_dir = str(get_data_set_path("sf0.1"))
    vectors = dict(
        queries.read_corpus_table(spark, corpus_dir, "embeddings")
        .drop("label")
        .collect()
    )
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0]
    )
    actual = sorted(queries.nearest_embeddings(spark, corpus_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert len(hits) >= 0.95 * len(expected)
    dot_products = [
        np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(dot_products, abs=1e-14)


def test_search_handles_ties_duplicates_and_invalid_rows(spark):
    vectors = {vec_id: [vec_id % 5 - 2.0, vec_id % 3 + 1.0] for vec_id in range(30)}
    vectors |= {vec_id: [9.0, 0.0] for vec_id in range(100, 200)}
    rows = [(vec_id, vector, None) for vec_id, vector in vectors.items()]
    rows += [rows[0], (None, [1.0, 1.0], 0), (200, [-3.0], 0)]
    vectors[200] = [-3.0, 0.0]
    embeddings_df = with_invalid_vectors(spark, rows)
    graph = neighbours.build_graph(embeddings_df, max_results=150)
    actual = neighbours.search(graph, embeddings_df, 150, visits_per_task=50).collect()
    assert sorted(actual) == brute_force_knn(vectors, vectors, 150)
    with pytest.raises(ValueError, match="max_results"):
        neighbours.search(graph, embeddings_df, 151)


def test_empty_input(spark):
    empty_df = create_local_dataframe(spark, [], SCHEMA)
    assert neighbours.search(neighbours.build_graph(empty_df), empty_df).collect() == []
    assert find_near_duplicate_vectors(empty_df).collect() == []


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == expected


def test_lsh_collides_for_pairs_at_threshold_but_not_unrelated_pairs():
    rng = np.random.default_rng(0)
    lsh = CrossPolytopeLSH()
    base = l2_normalise(rng.normal(size=(10_000, 64)))
    noise = rng.normal(size=(10_000, 64))
    orthogonal = l2_normalise(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    left = lsh.probes(base)
    right = lsh.probes(0.93 * base + (1 - 0.93**2) ** 0.5 * orthogonal)

    def count_collisions(probes_a, probes_b):
        return (
            ((probes_a == probes_b[:, :, :1]) | (probes_b == probes_a[:, :, :1]))
            .any(axis=(1, 2))
            .sum()
        )

    assert count_collisions(left, right) >= 9999
    assert count_collisions(left, right[::-1]) <= 10


def test_pairs_are_counted_once_across_hash_tables_and_tiles(spark):
    rng = np.random.default_rng(1)
    centres = np.repeat(
        l2_normalise(rng.normal(size=(60, 48))), [150, 40] + [3] * 58, axis=0
    )
    vectors = (centres + 0.037 * rng.normal(size=centres.shape)) * rng.uniform(
        1, 9, (364, 1)
    )
    vectors = np.concatenate([vectors, vectors[[0] * 30], vectors[150:160]]).astype(
        np.float32
    )
    labels = [None if i % 17 == 1 else int(i % 11 == 2) for i in range(len(vectors))]
    rows = [(i, vector, labels[i]) for i, vector in enumerate(vectors.tolist())]

    unit_vectors = l2_normalise(vectors.astype(float))
    adjacency = defaultdict(list)
    for src, dst in np.argwhere(unit_vectors @ unit_vectors.T >= 0.93).tolist():
        if src != dst and labels[src] == labels[dst] is not None:
            adjacency[src].append(dst)
    edges = [(src, dst) for src in adjacency for dst in adjacency[src]]
    components = find_connected_components(
        range(-len(INVALID_VECTORS), len(rows)), edges
    )
    expected = [
        (vec_id, len(adjacency[vec_id]), root, vec_id == root)
        for vec_id, root in components.items()
    ]

    embeddings_df = with_invalid_vectors(spark, [*rows, rows[5], (None, *rows[0][1:])])
    assert (
        sorted(find_near_duplicate_vectors(embeddings_df, tile_side=32).collect())
        == expected
    )
