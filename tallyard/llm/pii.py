"""PII detection and redaction using weak supervision.

The four base kinds are detected by regex and checksum and are always accepted. For the other
kinds, labelers vote on candidate spans. A single pass over the corpus counts the vote patterns,
and expectation-maximisation uses those counts to estimate each labeler's accuracy and a
probability per pattern. A span classifier trained on these soft labels makes the final decision.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyard.llm import pii_labelers, weak_labels
from tallyard.llm.batches import batch_by_bytes, map_texts, sanitize_utf8
from tallyard.llm.pii_patterns import Span, find_base_spans

# Training target for candidates on which every labeler abstains.
UNSUPPORTED_PRIOR = 0.02
# Minimum log-odds to accept a candidate. Above zero so that a tied vote never causes a redaction.
MIN_LOG_ODDS = 0.4

_BATCH_BYTES = 2**20
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_PATTERN_COUNTS_SCHEMA = "kind string, votes array<long>, shape array<string>, n long"


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and the span classifier's feature weights."""

    accuracies: dict[str, float]
    weights: dict[str, float]

    def spans(self, text: str) -> list[Span]:
        """Return the base spans, followed by the accepted candidates sorted by kind and start.

        Candidates that overlap a base span are dropped.
        """
        base_spans = find_base_spans(text)
        accepted = sorted(
            candidate.span
            for candidate in pii_labelers.candidates(text)
            if self._takes(candidate)
        )
        covered = bytearray(len(text) if accepted else 0)
        for _, start, end in base_spans if accepted else ():
            covered[start:end] = b"\1" * (end - start)
        return base_spans + [
            span for span in accepted if not any(covered[span.start : span.end])
        ]

    def _takes(self, candidate: pii_labelers.Candidate) -> bool:
        features = _build_features(
            candidate.span.kind,
            pii_labelers.votes(candidate),
            pii_labelers.shape(candidate),
        )
        return (
            sum(self.weights.get(feature, 0.0) for feature in features) >= MIN_LOG_ODDS
        )


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a span model on all candidates in the `text` column. No labels are required.

    Only the counts of distinct patterns are collected to the driver, and the labelers bound how
    many there can be. If the corpus has no candidates, the model detects only the base kinds.
    """
    partial_counts = docs.select(sanitize_utf8("text").alias("text")).mapInArrow(
        _count_patterns, _PATTERN_COUNTS_SCHEMA
    )
    pattern_counts = partial_counts.groupBy("kind", "votes", "shape").agg(
        F.sum("n").alias("n")
    )
    patterns = sorted(pattern_counts.collect())
    n_labelers = len(pii_labelers.LABELERS)
    votes = np.array([row.votes for row in patterns]).reshape(len(patterns), n_labelers)
    counts = np.array([row.n for row in patterns], float)
    accuracies = weak_labels.estimate_accuracies(votes, counts)
    targets = np.where(
        votes.any(axis=1),
        weak_labels.compute_posterior(votes, accuracies),
        UNSUPPORTED_PRIOR,
    )

    feature_sets = [
        set(_build_features(row.kind, row.votes, row.shape)) for row in patterns
    ]
    feature_names = sorted(set().union(*feature_sets))
    design_matrix = np.array(
        [[name in features for name in feature_names] for features in feature_sets],
        float,
    )
    weights = weak_labels.fit_soft_labels(
        design_matrix.reshape(len(feature_sets), len(feature_names)), targets, counts
    )
    return SpanModel(
        dict(zip(pii_labelers.LABELERS, accuracies.tolist())),
        dict(zip(feature_names, weights.tolist())),
    )


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a `spans` column with the kind, start and end of each PII span in the full `text`.

    Offsets are in code points and the end is exclusive. Spans of different kinds may overlap. Null
    and empty texts have no spans. All rows are preserved, including duplicates, and an existing
    `spans` column is overwritten.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(model.spans, texts.to_pylist())), _SPANS_ARROW_TYPE)

    return docs.withColumn(
        "spans", map_texts("text", detect_spans, _SPANS_SCHEMA, _BATCH_BYTES)
    )


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`. Nulls are preserved.

    Overlapping spans are merged and take the kind of the earliest span, or the longest on a tie.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact(text, model.spans(text)) for text in texts.to_pylist()]
        )

    redacted_text = map_texts("text", redact_batch, "string", _BATCH_BYTES)
    return docs.withColumn("text", when(col("text").isNotNull(), redacted_text))


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(
        (
            candidate.span.kind,
            tuple(pii_labelers.votes(candidate)),
            tuple(pii_labelers.shape(candidate)),
        )
        for batch in batches
        for texts in batch_by_bytes(batch["text"], _BATCH_BYTES)
        for text in texts.to_pylist()
        for candidate in pii_labelers.candidates(text)
    )
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, names=["kind", "votes", "shape", "n"])


def _build_features(kind: str, votes: Sequence[int], shape: Sequence[str]) -> list[str]:
    vote_features = [
        f"{name}={vote}" for name, vote in zip(pii_labelers.LABELERS, votes) if vote
    ]
    return [
        *(vote_features or ["no_votes"]),
        *(f"{kind}:{feature}" for feature in shape),
    ]


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
