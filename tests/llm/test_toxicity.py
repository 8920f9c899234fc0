"""Tests for the toxicity model, using held-out accuracy and rows with known labels."""

from math import exp, sqrt

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import queries, toxicity
from tallyard.llm.ftrl import Ftrl
from tallyard.llm.grams import hashed_grams
from tallyard.operators.tables import create_local_dataframe
from tests.llm.support import make_documents_df, generate_text, with_conflicting_columns
from tests.support.fixtures import get_data_set_path


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


def make_comment(number: int) -> str:
    """Build a synthetic comment that is toxic for odd numbers. Only word order separates the classes."""
    first, last = ("you", "grob") if number % 2 else ("grob", "you")
    return f"{generate_text(number, 20)} {first} filler{number} {last} {generate_text(-number, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (None, 1),
        (0, None),
        (1, 1),
        (2, 7),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*map(make_comment, range(200)), None])
    )
    return toxicity.fit_toxicity_model(
        docs_df, with_conflicting_columns(make_labels_df(spark, labels))
    )


def test_skip_grams_separate_classes_that_unigrams_cannot(spark, model):
    held_out_df = make_documents_df(spark, map(make_comment, range(1000, 1100)))
    filtered_df = toxicity.drop_toxic_documents(held_out_df, model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(0, 100, 2))
    assert len(model.weights) < 50


def test_scores_edge_cases_and_long_texts_without_truncation(spark, model):
    padding = "word " * 300_000
    texts = [
        None,
        "",
        "?!",
        padding,
        padding + "YOU, big Grob!",
        "you x grob",
        "you x grob",
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    scores = [
        row.score
        for row in toxicity.score_toxicity(docs_df, model).sort("doc_id").collect()
    ]
    assert scores[:4] == pytest.approx([1 / (1 + exp(-model.intercept))] * 4)
    assert scores[4] == scores[5] == scores[6] > 0.9
    filtered_df = toxicity.drop_toxic_documents(docs_df, model, 0.9)
    assert filtered_df.columns == docs_df.columns
    assert [(row.doc_id, row.score) for row in filtered_df.collect()] == [
        (n, "x") for n in range(4)
    ]


def test_ngrams_do_not_cross_document_boundaries():
    def get_ngram_hashes(texts, index):
        return [
            hashes[doc_indices == index].tolist()
            for doc_indices, hashes in hashed_grams(pa.array(texts))
        ]

    assert get_ngram_hashes(["a b", "C d-e f", "", "g"], 1) == get_ngram_hashes(
        ["c D e\nf"], 0
    )
    assert list(map(len, get_ngram_hashes(["天気 予報 abc"], 0))) == [5, 4, 3, 3, 2]


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(0)
    examples = [np.flatnonzero(rng.random(6) < 0.5) for _ in range(60)]
    y = np.array([int(0 in example) for example in examples])
    learner = Ftrl(alpha=0.3, beta=1, l1=2, l2=0.5, epochs=1)
    z, n = [0.0] * 7, [0.0] * 7

    def compute_weight(i):
        l1 = learner.l1 * (i < 6)
        curvature = (1 + sqrt(n[i])) / 0.3 + 0.5
        return 0 if abs(z[i]) <= l1 else (np.sign(z[i]) * l1 - z[i]) / curvature

    for index in np.random.default_rng(learner.seed).permutation(60):
        weights = {i: compute_weight(i) for i in [*examples[index], 6]}
        gradient = 1 / (1 + exp(-sum(weights.values()))) - y[index]
        for i, weight in weights.items():
            z[i] += gradient - (sqrt(n[i] + gradient**2) - sqrt(n[i])) / 0.3 * weight
            n[i] += gradient**2
    fitted_weights, intercept = learner.fit(examples, y, np.ones(6))
    assert [*fitted_weights, intercept] == pytest.approx(
        [compute_weight(i) for i in range(7)]
    )
    assert (fitted_weights == 0).any()


def test_fit_on_capped_sample_is_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, map(make_comment, range(300)))
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(300)])
    first_model, second_model = (
        toxicity.fit_toxicity_model(docs_df.repartition(n), labels_df, 40)
        for n in (1, 5)
    )
    assert first_model.weights.tolist() == second_model.weights.tolist() != []


def test_learns_rare_toxic_terms_among_many_common_features(spark):
    # Synthetic data: all texts share 250,000 features, and toxic texts contain one of two insults.
    common_text = " ".join(f"w{i}" for i in range(50_000))
    first_words = ["grob"] * 6 + ["snarf"] * 6 + ["hello"] * 12
    docs_df = make_documents_df(
        spark,
        [f"{word} n{doc_id} {common_text}" for doc_id, word in enumerate(first_words)],
    )
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(word != "hello")) for doc_id, word in enumerate(first_words)],
    )
    model = toxicity.fit_toxicity_model(docs_df, labels_df)
    _, insult_hashes = next(hashed_grams(pa.array(["grob snarf"])))
    assert set(insult_hashes) <= set(model.features[model.weights > 0])


@pytest.mark.parametrize("texts", [[], ["calm", "quiet"]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, texts):
    docs_df = make_documents_df(spark, texts)
    model = toxicity.fit_toxicity_model(docs_df, make_labels_df(spark, [(0, 0)]))
    assert toxicity.drop_toxic_documents(docs_df, model).count() == len(texts)


def test_held_out_accuracy_on_corpus(spark):
    corpus_dir = str(get_data_set_path("sf0.1"))
    scores = queries.toxicity_scores(spark, corpus_dir).toPandas()
    assert (
        len(scores) == queries.read_corpus_table(spark, corpus_dir, "documents").count()
    )
    assert scores.score.between(0, 1).all()
    labeled_scores = scores[scores.held_out].merge(
        queries.read_corpus_table(spark, corpus_dir, "labels").toPandas()
    )
    assert labeled_scores[labeled_scores.toxic == 1].predicted.mean() > 0.8
    assert labeled_scores[labeled_scores.toxic == 0].predicted.mean() < 0.01
