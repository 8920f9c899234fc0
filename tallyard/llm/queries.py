"""Queries that run each operator on a full corpus table with production parameters."""

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    explode,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sequence,
    sha2,
    size,
    transform,
)

from tallyard.llm import (
    bpe,
    chat,
    mixing,
    neighbours,
    pii,
    simhash,
    token_counts,
    toxicity,
)
from tallyard.llm.batches import sanitize_utf8
from tallyard.llm.embedding_dedup import find_near_duplicate_vectors
from tallyard.llm.main_text import extract_main_text
from tallyard.llm.pii_patterns import BASE_KINDS
from tallyard.sources.dataset import get_table_path

TOKENIZER_NAME = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SHINGLE_SIZE = 4
MAX_HAMMING_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
N_NEIGHBORS = 20
QUERY_ID_STEP = 20
MIN_COSINE_SIMILARITY = 0.93


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings`, `pages` or `conversations` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the corpus tokenizer in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Compute the number of copies per document, assigning `SOURCE_WEIGHTS` round-robin."""
    sizes = mixing.compute_doc_sizes(docs)
    return mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.search(
        neighbours.build_graph(embeddings, N_NEIGHBORS), query_vectors, N_NEIGHBORS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, plus base-kind counts and a digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return pii.find_pii(docs, pii.fit_span_model(docs)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = plan_source_mix(read_corpus_table(spark, data_dir, "documents"))
    exploded = plan.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return exploded.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, resolve_tokenizer_path()).select(
        "doc_id",
        octet_length(sanitize_utf8("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        docs, SHINGLE_SIZE, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    digests_udf = arrow_udf(
        _compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    round_trip = bpe.encode_and_decode(spark, "text", resolve_tokenizer_path())
    return docs.select("doc_id", digests_udf(round_trip).alias("digests")).select(
        "doc_id", "digests.*"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to same-label near duplicates, its group, and its keep flag."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE_SIMILARITY
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with a mask of that participant's turns."""
    return chat.render_per_participant(
        read_corpus_table(spark, data_dir, "conversations")
    )


def _compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array(
            {
                "n_tokens": len(ids),
                "ids_sha256": hashlib.sha256(
                    ids.values.to_numpy().astype("<u4")
                ).hexdigest(),
                "decoded_sha256": hashlib.sha256(text.as_buffer()).hexdigest(),
            }
            for ids, text in zip(batch.field("token_ids"), batch.field("decoded"))
        )
