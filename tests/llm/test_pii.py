"""Test PII detection and redaction. All names, addresses and numbers here are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pytest

from tallyard.llm import pii, queries, weak_labels
from tallyard.llm.pii_patterns import BASE_KINDS, find_base_spans
from tests.llm.support import (
    get_corpus_dir,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

REDACTIONS = {
    "Yesterday Maria Schmidt called.": "Yesterday [NAME] called.",
    "Ask Dr. Okon Varelli about it.": "Ask Dr. [NAME] about it.",
    "She lives at 12 Larch Hill Road, flat 3.": "She lives at [ADDRESS], flat 3.",
    "He was born on 1980-02-03.": "He was born on [BIRTH_DATE].",
    "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [IBAN] please",
    "client 2001:db8::8a2e:370:7334 left": "client [IPV6] left",
    "Call (415) 555-0132 today": "Call [LOCAL_PHONE] today",
    "write to kim [at] example [dot] org": "write to [MASKED_EMAIL]",
    "SSN: 219-09-9999": "SSN: [NATIONAL_ID]",
    "😀 a.b@example.com, 10.0.0.1": "😀 [EMAIL], [IP]",
    "+1 (415) 555-0132 or 4111 1111 1111 1111": "[PHONE] or [CARD]",
    "x@10.0.0.1.example": "[EMAIL]",
}
NON_PII_TEXTS = [
    "The Golden Gate Bridge is red.",
    "They met at John Hopper University.",
    "Version released 2020-01-05.",
    "Order 415-555-0199 has shipped.",
    "Serial 000-000-0000 and ticket 000-00-0000.",
    "Invoice FR00 1234 5678 9012 is due.",
    "Part 00:1a:2b:3c failed.",
    "Code DE00 3704 0044 0532 0130 01 is wrong.",
    "Happy New Year at 12:30:45:10, 4111111111111112, 1.2.3.256",
]


def reference_base_spans(text: str) -> list[tuple]:
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card_number(match):
        luhn_digits = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        ]
        return (
            13 <= len(luhn_digits) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_digits) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(BASE_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(
        make_documents_df(spark, [*REDACTIONS, *NON_PII_TEXTS, None, ""] * 3)
    )


def test_base_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"@@...+- ()aé0019",
        "25",
        "256",
        "0255",
        "4111",
        "1.2",
        "a.b",
        "+1 555",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 25)))
        assert find_base_spans(text) == reference_base_spans(text)
        seen_kinds.update(span.kind for span in find_base_spans(text))
    assert seen_kinds == set(BASE_KINDS)


def test_adversarial_input_does_not_cause_catastrophic_backtracking(model):
    start_time = time.process_time()
    for fragment in ("a", "1", "1 ", "+1", "@a", " @a.b", "1.", "a:", "a(at)"):
        model.spans(fragment * 100_000)
    assert time.process_time() - start_time < 20


def test_redacts_pii_without_false_positives(spark, model):
    long_text = generate_text(1, 200_000)
    expected = REDACTIONS | {text: text for text in [*NON_PII_TEXTS, "", None]}
    expected[f"{long_text} a@b.example"] = f"{long_text} [EMAIL]"
    docs_df = with_conflicting_columns(make_documents_df(spark, [*expected] * 2))
    redacted_df = pii.redact_pii(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [*expected.values()] * 2


def test_span_offsets_are_in_code_points(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["😀 Mr. Okon Varelli a@b.example", None])
    )
    spans = [
        list(map(tuple, row.spans)) for row in pii.find_pii(docs_df, model).collect()
    ]
    assert spans == [[("email", 19, 30), ("name", 6, 18)], []]


def test_estimates_labelling_function_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    patterns_and_counts = np.unique(
        votes * (rng.random(votes.shape) < 0.6), axis=0, return_counts=True
    )
    assert weak_labels.estimate_accuracies(*patterns_and_counts) == pytest.approx(
        accuracies, abs=0.02
    )


def test_model_fitted_on_empty_input_detects_base_kinds(spark):
    model = pii.fit_span_model(make_documents_df(spark, []))
    assert pii.find_pii(make_documents_df(spark, []), model).collect() == []
    assert model.spans("Maria Schmidt, 10.0.0.1") == [("ip", 15, 23)]


def test_corpus_query_matches_reference(spark):
    docs_df = queries.read_corpus_table(spark, get_corpus_dir(), "documents")
    rows = (
        queries.personal_data_spans(spark, get_corpus_dir())
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) == docs_df.count()
    for row in rows:
        spans = reference_base_spans(row.text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (
            serialised_spans,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == serialised_spans.count(kind) for kind in BASE_KINDS
        )
