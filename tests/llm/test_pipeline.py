"""Test the five pipeline stages end to end on a small corpus with synthetic toxic text and PII."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyard.operators.tables import create_local_dataframe
from tallyard.scratch import materialize
from tests.llm.support import (
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
INSULTS = set(range(0, 200, 5))
COPIES = {301, 302, 304}


def write_corpus(spark, corpus_dir, texts: list[tuple]) -> str:
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 3], None) for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in INSULTS)) for doc_id, _ in texts[:150]]
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    texts = [
        (doc_id, generate_text(doc_id, 40) + " you grobnik" * (doc_id in INSULTS))
        for doc_id in range(200)
    ]
    long_text = generate_text(300, 1500)
    texts += [
        (300, long_text),
        (301, long_text),
        (302, f"{long_text} end"),
        (303, None),
        (304, ""),
    ]
    texts += [(306, "mail kim@example.org"), (None, "no id"), texts[1]]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        results[name] = docs_df.collect()
    return results


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name][0].__fields__ == stages["input"][0].__fields__


def test_filters_drop_only_toxic_and_duplicate_documents(stages):
    assert ids(stages["input"]) - ids(stages["toxicity"]) == Counter(INSULTS)
    assert ids(stages["toxicity"]) - ids(stages["simhash_near_dedup"]) == Counter(
        [1, *COPIES]
    )


def test_redaction_changes_only_pii(stages):
    original_texts = {row.doc_id: row.text for row in stages["simhash_near_dedup"]}
    assert {row.doc_id: row.text for row in stages["pii"]} == original_texts | {
        306: "mail [EMAIL]"
    }
    assert all(row.n_chars == (row.text and len(row.text)) for row in stages["pii"])


def test_mixing_matches_source_weights(stages):
    word_counts = Counter()
    for row in stages["mixing"]:
        word_counts[row.source] += len((row.text or "").split())
    total_words = sum(len((row.text or "").split()) for row in stages["pii"])
    actual_weights = [
        8 * word_counts[source] / total_words for source in ("a", "b", None)
    ]
    assert actual_weights == pytest.approx([5, 2, 1], 0.03)


def test_tokenizes_every_sampled_row(stages):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = {row.doc_id: row.text or "" for row in stages["mixing"]}
    assert ids(stages["bpe"]) == ids(stages["mixing"])
    for row in stages["bpe"]:
        assert (
            row.token_ids == reference_tokenizer.encode(texts[row.doc_id]).ids
            and row.round_trips
        )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
