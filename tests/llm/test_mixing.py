"""Test source mixing: target sizes, dual optimality conditions for sampling rates, and rounding."""

from collections import Counter

import numpy as np
import pytest

from tallyard.llm import mixing, queries
from tallyard.operators.tables import create_local_dataframe
from tests.llm.support import (
    get_corpus_dir,
    get_executed_plan,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, text string"


def reference_target_sizes(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        size_per_weight = (
            sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        over_cap = [
            source
            for source in weights
            if size_per_weight * weights[source] > 3 * source_sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_valid_mixing_plan(rows, get_repeats=lambda row: 1):
    source_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size * get_repeats(row)
    for source, target in reference_target_sizes(source_sizes).items():
        source_rows = [row for row in rows if row.source == source]
        size, rate, copies = (
            np.array([row[c] for row in source_rows])
            for c in ("size", "rate", "copies")
        )
        weighted_size = size * np.array(list(map(get_repeats, source_rows)))
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert weighted_size @ rate == pytest.approx(target, rel=1e-5)
        is_unclipped = (size > 0) & (rate > 1e-300) & (rate < 3)
        dual_values = np.log(rate[is_unclipped]) / size[is_unclipped]
        assert np.allclose(dual_values, dual_values[:1])
        assert (
            (np.floor(rate) <= copies) & (copies <= np.ceil(rate)) & (copies <= 3)
        ).all()
        assert abs(weighted_size @ copies - target) <= weighted_size.max() / 2


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, "b", "w " * (i % 40)) for i in range(900)]
    rows += [(1000 + i, "😀", "w\n" * (1 + i**2)) for i in range(40)]
    rows += [(2000 + i, None, "w\tw " * i) for i in range(150)]
    rows += [
        (3000, "a", "tiny source"),
        (3001, "blank", None),
        (3002, "ｚ", "w " * 100_000),
    ]
    rows += [
        (None, "b", "no id"),
        (None, "b", "none either"),
        (5, "b", "shared id"),
        *rows[:30],
    ]
    return with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def odd_plan(odd_docs):
    return queries.plan_source_mix(odd_docs)


def test_plan_is_valid_for_edge_cases(odd_docs, odd_plan):
    rows = odd_plan.collect()
    assert sum(row.repeats for row in rows) == odd_docs.count()
    assert_valid_mixing_plan(rows, lambda row: row.repeats)


def test_apply_mix_emits_planned_copies_without_python_udfs(odd_docs, odd_plan):
    mixed_df = mixing.apply_mix(odd_docs, odd_plan)
    assert mixed_df.columns == odd_docs.columns and "Python" not in get_executed_plan(
        mixed_df
    )
    expected = Counter()
    for row in odd_plan.collect():
        expected[row.doc_id, row.size] += row.copies * row.repeats
    actual = Counter(
        (row.doc_id, len((row.text or "").split())) for row in mixed_df.collect()
    )
    assert actual == expected


def test_plan_is_independent_of_partitioning(odd_docs, odd_plan):
    assert set(queries.plan_source_mix(odd_docs.repartition(3)).collect()) == set(
        odd_plan.collect()
    )


def test_handles_infeasible_budget_and_missing_source_weights(spark):
    sizes_df = mixing.compute_doc_sizes(
        create_local_dataframe(spark, zip([1, 2, 3], "abc", "www"), SCHEMA)
    )
    weights_df = create_local_dataframe(
        spark, zip("abz", [1.0, None, 9.0]), "source string, weight double"
    )
    plan_df = mixing.plan_mix(sizes_df, weights_df, budget=10.0, max_copies=4)
    assert dict(plan_df.select("doc_id", "copies").collect()) == {1: 4, 2: 0, 3: 0}


def test_empty_input(spark):
    docs_df = create_local_dataframe(spark, [], SCHEMA)
    assert mixing.apply_mix(docs_df, queries.plan_source_mix(docs_df)).collect() == []


def test_corpus_query_meets_source_targets(spark):
    rows = queries.source_mix(spark, get_corpus_dir()).collect()
    docs = queries.read_corpus_table(spark, get_corpus_dir(), "documents").collect()
    expected = sorted((doc.doc_id, len(doc.text.encode().split())) for doc in docs)
    assert sorted((row.doc_id, row.size) for row in rows) == expected
    assert_valid_mixing_plan(rows)
    target_ratios = Counter()
    for row in rows:
        target_ratios[row.source] += row.taken / row.target
    assert list(target_ratios.values()) == pytest.approx(
        [1] * len(target_ratios), abs=0.02
    )
