"""Toxicity scoring with FTRL-proximal logistic regression on hashed n-grams and skip-grams.

Features are binary, so a slur contributes the same weight regardless of document length. Hashes
are 64-bit so that long texts do not pick up weights through collisions. The model is kept small
by L1 regularisation instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from tallyard.llm.arrays import to_list_array
from tallyard.llm.batches import (
    batch_by_bytes,
    map_texts,
    cache_per_worker,
    sanitize_utf8,
)
from tallyard.llm.ftrl import Ftrl
from tallyard.llm.grams import Vocabulary, hashed_grams
from tallyard.operators.tables import create_local_dataframe
from tallyard.scratch import materialize

TOXICITY_THRESHOLD = 0.3
MIN_TOXIC_TEXTS = 3
SMOOTHING_TEXTS = 10
_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes, their non-zero weights and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 6000,
    bytes_per_class: int = 24 * 2**20,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Fit a model on the `docs` (doc_id, text) labelled 0 or 1 in `labels` (doc_id, toxic).

    Training uses a hash-based sample of at most `texts_per_class` untruncated texts and
    `bytes_per_class` bytes per class, and the intercept is corrected for the sampling rates. L1
    selects among all features that occur in at least `MIN_TOXIC_TEXTS` sampled toxic texts.

    Texts are deduplicated and treated as toxic if any duplicate is labelled toxic. Null ids and
    other label values are ignored. If either class is missing, the model predicts the base rate
    for every text.
    """
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("y"))
    )
    texts = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    texts = texts.withColumn("digest", xxhash64("text"))
    labelled = materialize(
        texts.select("doc_id", "digest", octet_length("text").alias("n_bytes"))
        .join(doc_labels, "doc_id")
        .groupBy("digest", "n_bytes")
        .agg(F.max("y").cast("int").alias("y")),
        "labelled",
    )
    class_counts = dict(labelled.groupBy("y").count().collect())
    class_dfs = [labelled.filter(col("y") == y) for y in (0, 1)]
    sampled_digests = [
        _sample_text_digests(class_df, texts_per_class, bytes_per_class)
        for class_df in class_dfs
    ]
    if not all(sampled_digests):
        odds = (class_counts.get(1, 0) + 1e-9) / (class_counts.get(0, 0) + 1e-3)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), log(odds))

    sample_labels = [
        (digest, y) for y, digests in enumerate(sampled_digests) for digest in digests
    ]
    sample_labels = broadcast(
        create_local_dataframe(docs.sparkSession, sample_labels, "digest long, y int")
    )
    sample = materialize(
        texts.drop("doc_id").join(sample_labels, "digest").distinct(), "sample"
    )
    features = _select_candidate_features(sample.filter("y = 1"))
    weights, intercept = _fit_sample(sample, features, learner)
    oversampling_ratio = (len(sampled_digests[1]) / class_counts[1]) / (
        len(sampled_digests[0]) / class_counts[0]
    )
    is_nonzero = weights != 0
    return ToxicityModel(
        features[is_nonzero], weights[is_nonzero], intercept - log(oversampling_ratio)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add `output_col` with the toxicity probability, computed only from the full `text`.

    Null and empty texts are scored using the intercept alone. All rows are preserved, including
    duplicates, and an existing column with the same name is overwritten.
    """
    get_model = cache_per_worker(
        docs.sparkSession,
        (model.features, model.weights, model.intercept),
        lambda params: (Vocabulary(params[0]), *params[1:]),
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        vocabulary, weights, intercept = get_model()
        text_indices, feature_indices = vocabulary.present(texts)
        log_odds = intercept + np.bincount(
            text_indices, weights[feature_indices], len(texts)
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return docs.withColumn(
        output_col, map_texts("text", score_batch, "double", _BATCH_BYTES)
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _sample_text_digests(
    labelled: DataFrame, max_texts: int, max_bytes: int
) -> list[int]:
    """Return the digests of the first texts in hash order that fit the count and byte limits."""
    digests = []
    for row in labelled.orderBy("digest").limit(max_texts).collect():
        if row.n_bytes <= max_bytes:
            digests.append(row.digest)
            max_bytes -= row.n_bytes
    return digests


def _select_candidate_features(toxic_docs: DataFrame) -> np.ndarray:
    def extract_distinct_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batch_by_bytes(batch["text"], _BATCH_BYTES):
                for text_indices, hashes in hashed_grams(texts):
                    _, unique_indices = np.unique(
                        hashes + text_indices, return_index=True
                    )
                    yield pa.record_batch({"feature": hashes[unique_indices]})

    doc_frequencies = (
        toxic_docs.mapInArrow(extract_distinct_grams, "feature long")
        .groupBy("feature")
        .count()
    )
    frequent_features = doc_frequencies.filter(col("count") >= MIN_TOXIC_TEXTS).select(
        "feature"
    )
    return np.sort(frequent_features.toArrow()["feature"].to_numpy())


def _fit_sample(
    sample: DataFrame, features: np.ndarray, learner: Ftrl
) -> tuple[np.ndarray, float]:
    """Fit the learner on `sample` and return the binary feature weights and the intercept.

    During training, each feature is scaled by its log-count ratio between the two classes (Wang
    and Manning, "Baselines and Bigrams"), so that discriminative words are learnt from few
    examples.
    """
    get_vocabulary = cache_per_worker(sample.sparkSession, features, Vocabulary)

    def featurize_batch(texts: pa.Array) -> pa.Array:
        text_indices, feature_indices = get_vocabulary().present(texts)
        return to_list_array(
            np.searchsorted(text_indices, range(len(texts) + 1)),
            feature_indices.astype(np.int32),
        )

    features_col = map_texts("text", featurize_batch, "array<int>", _BATCH_BYTES).alias(
        "numbers"
    )
    table = sample.select("digest", "y", features_col).toArrow()
    order = np.argsort(table["digest"].to_numpy())
    # Use zero-copy views of the Arrow buffers so that the sample is held in memory only once.
    examples = [table["numbers"][int(row)].values.to_numpy() for row in order]
    y = table["y"].to_numpy()[order]
    counts = np.zeros((2, len(features)))
    for label, feature_indices in zip(y, examples):
        counts[label, feature_indices] += 1
    clean_freq = counts[0] / (1 - y.mean())
    toxic_freq = counts[1] / y.mean()
    log_ratios = np.log((toxic_freq + SMOOTHING_TEXTS) / (clean_freq + SMOOTHING_TEXTS))
    weights, intercept = learner.fit(examples, y, log_ratios)
    return weights * log_ratios, intercept
