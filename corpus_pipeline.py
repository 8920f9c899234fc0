"""Five-stage pipeline from raw documents to token ids. Each stage consumes the previous output.

A stage takes the Spark session, the current documents and the corpus directory. All stages except
the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tallyard.llm import bpe, mixing, pii, queries, simhash, toxicity
from tallyard.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labeled documents and drop the documents it flags."""
    model = toxicity.fit_toxicity_model(
        docs, queries.read_training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic_documents(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group. Blank texts form one group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_SIZE, queries.MAX_HAMMING_DISTANCE
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. Null texts stay null."""
    redacted_df = pii.redact_pii(docs, pii.fit_span_model(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their doc_id."""
    return mixing.apply_mix(docs, queries.plan_source_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its token ids, the token count and a round-trip decoding flag."""
    encoded_df = docs.withColumn(
        "token_ids",
        bpe.encode_and_decode(spark, "text", queries.resolve_tokenizer_path()),
    )
    return encoded_df.withColumns(
        {
            "token_ids": col("token_ids.token_ids"),
            "n_tokens": size("token_ids.token_ids").cast("long"),
            "round_trips": col("token_ids.decoded") == coalesce("text", lit("")),
        }
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
