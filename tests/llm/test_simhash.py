"""Test SimHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tallyard.llm import queries, simhash
from tallyard.llm.components import connected_components
from tallyard.operators.tables import create_local_dataframe
from tests.llm.support import (
    get_corpus_dir,
    make_documents_df,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_clusters(texts: dict) -> set[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    return {
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in find_connected_components(fingerprints, edges).items()
    }


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_hamming_edges_yield_same_components_as_brute_force(spark, max_distance):
    rng, fingerprints = random.Random(max_distance), {0, 2**64 - 1}
    for bits, n_members in [(range(64), 6)] * 60 + [
        (range(52, 64), 150),
        (range(0, 64, 3), 150),
    ]:
        centre = rng.getrandbits(64)
        for _ in range(n_members):
            fingerprints.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 5)))
            )
    fingerprints = [value - 2**63 for value in fingerprints]
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.find_hamming_edges(fingerprints_df, max_distance).collect()
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs
    )
    assert len(edges) <= 10 * len(fingerprints)


def test_connected_components_of_chain_and_star_without_contraction(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (500, 100),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), 1
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(components_df.collect()) == sorted(
        item for item in expected.items() if item[0] > item[1]
    )


def test_edge_case_texts_match_reference(spark):
    long_text = generate_text(1, 70_000)
    texts = [None, "", " \n", "One", "oNE", "É", "é", "a b", "a\tb c d e", "a\xa0b"]
    texts += [long_text, long_text + " and more", generate_text(2, 300)]
    rows = simhash.find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, texts))
    ).collect()
    actual = {(doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in rows}
    assert actual == reference_clusters(dict(enumerate(texts)))
    assert [root for _, _, root in sorted(actual)] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
        10,
        12,
    ]


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (4, "A"),
        (3, "other words"),
        (None, "no id at all"),
    ]
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = sorted((row.text, row.doc_id) for row in deduplicated_df.collect())
    assert actual == [("a", 3), ("no id at all", None), ("other words", 3)]


def test_empty_input(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )


def test_corpus_query_matches_reference(spark):
    docs_df = queries.read_corpus_table(spark, get_corpus_dir(), "documents").select(
        "doc_id", "text"
    )
    clusters = reference_clusters(dict(docs_df.collect()))
    expected = [
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in clusters
    ]
    assert sorted(queries.simhash_groups(spark, get_corpus_dir()).collect()) == sorted(
        expected
    )
