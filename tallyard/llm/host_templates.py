"""Detect boilerplate text per host from text frequencies across all of its pages.

Frequencies are computed in two passes. Page-level counts are enough to locate each page's article.
The second pass counts each cluster of near-duplicate articles once, so that text repeated only by
near-duplicates is not misclassified as boilerplate.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.llm.components import connected_components
from tallyard.llm.dom import Page
from tallyard.llm.minhash import minhash_bands
from tallyard.llm.skew import lookup_join, with_salted_group_aggregates
from tallyard.llm.wrapper import (
    RECURRING_SHARE,
    BoilerplateKeys,
    PageTemplate,
    find_boilerplate_keys,
    slot_texts,
)
from tallyard.scratch import materialize

_ROWS_PER_BATCH = 128

_TEXTS_SCHEMA = "texts array<struct<text long, size int>>"
_SLOTS_SCHEMA = f"slots array<struct<slot long, is_prose boolean, {_TEXTS_SCHEMA}>>"


def find_host_constants(pages: DataFrame) -> DataFrame:
    """Return `host`, `by_page` and `by_article` (see `BoilerplateKeys`) for hosts with recurring text.

    `pages` must have non-null `html` and numeric `host` columns.
    """
    page_slots = _map_rows(pages, _extract_slots, f"host long, {_SLOTS_SCHEMA}")
    page_slots = materialize(page_slots.distinct(), "page-texts")
    by_page = materialize(
        _constants(page_slots, page_slots.groupBy("host").count(), "by_page"), "by-page"
    )

    matched_pages = lookup_join(pages, by_page, ["host"], "html").where(
        "by_page IS NOT NULL"
    )
    features = _map_rows(
        matched_pages,
        _extract_article_features,
        f"host long, {_SLOTS_SCHEMA}, bands array<long>",
    )
    features = features.withColumn("node", xxhash64("host", "slots", "bands"))
    features = materialize(features.dropDuplicates(["node"]), "stories")
    bands = features.select("node", explode("bands").alias("band"))
    edges = with_salted_group_aggregates(
        bands, "band", "node", least=F.min("node")
    ).where("node != least")
    duplicate_clusters = connected_components(edges.select("node", "least"))
    articles = features.join(duplicate_clusters, "node", "left").select(
        "host", coalesce("root", "node").alias("article"), "slots"
    )
    article_counts = articles.groupBy("host").agg(
        count_distinct("article").alias("count")
    )
    by_article = _constants(
        articles, materialize(article_counts, "articles"), "by_article"
    )
    return by_page.join(by_article, "host", "left")


def _constants(pages: DataFrame, host_counts: DataFrame, output_col: str) -> DataFrame:
    """Return each host's boilerplate keys, deduplicating by `article` if that column is present."""
    slots = pages.select("*", inline("slots")).drop("slots")
    # Append a null sentinel text to each slot. Its count is the number of pages that fill the slot.
    texts = slots.select("*", inline(array_append("texts", lit(None)))).drop("texts")
    if "article" in pages.columns:
        texts = texts.distinct()
    counts = texts.groupBy("host", "slot", "is_prose", "text", "size").agg(
        count("*").alias("n")
    )
    counts = lookup_join(
        counts, host_counts.withColumnRenamed("count", "n_pages"), ["host"], "text"
    )

    n, is_text = col("n"), col("text").isNotNull()
    is_recurring = is_text & (n >= greatest(lit(2), RECURRING_SHARE * col("n_pages")))
    slot_stats = counts.groupBy("host", "slot", "is_prose", "n_pages").agg(
        F.sum(when(~is_text, n)).alias("n_filled"),
        count("text").alias("n_distinct"),
        F.sum(when(is_text, n)).alias("n_texts"),
        F.sum(n * col("size")).alias("n_chars"),
        collect_list(when(is_recurring, array("text", "size", "n"))).alias("recurring"),
    )
    keys = _map_rows(
        slot_stats.where("size(recurring) > 0"),
        _detect_constant_texts,
        "host long, texts array<long>",
    )
    return keys.groupBy("host").agg(flatten(collect_list("texts")).alias(output_col))


def _extract_slots(pages: pa.RecordBatch) -> list:
    return [pages["host"], [slot_texts(Page(html.as_py())) for html in pages["html"]]]


def _detect_constant_texts(tallies: pa.RecordBatch) -> list:
    slot_stats = tallies.drop_columns("host").to_pylist()
    return [tallies["host"], [find_boilerplate_keys(**stats) for stats in slot_stats]]


def _extract_article_features(pages: pa.RecordBatch) -> list:
    slots, article_texts = [], []
    for html, by_page in zip(pages["html"], pages["by_page"]):
        page = Page(html.as_py())
        template = PageTemplate(
            [page], BoilerplateKeys(set(by_page.values.to_numpy().tolist()), set())
        )
        slots.append(template.slot_texts(page))
        article_texts.append(" ".join(block.text for block in template.story(page)))
    bands = minhash_bands(
        pa.array(article_texts, pa.large_string()), pages["host"].to_numpy()
    )
    return [pages["host"], slots, bands]


def _map_rows(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Map each row to one row of `schema`. `batch_fn` returns the output columns for a small batch."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield pa.record_batch(
                    batch_fn(batch[start : start + _ROWS_PER_BATCH]),
                    schema=arrow_schema,
                )

    return df.mapInArrow(map_batches, schema)
