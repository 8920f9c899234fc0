"""Extract the main text of web pages using wrapper induction on pages from the same host.

Boilerplate is detected across all pages of a host. For DOM tree alignment, the pages are then
hash-partitioned into cohorts of bounded size, so that a large host is spread over many tasks.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyard.llm.batches import sanitize_utf8
from tallyard.llm.dom import Page
from tallyard.llm.host_templates import find_host_constants
from tallyard.llm.skew import lookup_join
from tallyard.llm.wrapper import BoilerplateKeys, PageTemplate
from tallyard.scratch import materialize
from tallyard.session import override_conf

MAX_COHORT_PAGES = 32
MAX_COHORT_BYTES = 16 * 2**20
_ROWS_PER_BATCH = 128
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of an absolute URL, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(make_valid_utf8(host)), lit(""))


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = MAX_COHORT_PAGES,
    cohort_bytes: int = MAX_COHORT_BYTES,
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for every row of `pages` (page_id, url, html).

    The text has one line per block, in document order, with character references decoded and
    whitespace collapsed. It is empty if the page is null or has no article. No template can be
    learned for a page that has no host or is its host's only page, so extraction falls back to the
    page's own markup and link density. Duplicate rows are preserved, duplicates and near-duplicates
    of a page do not cause its article to be treated as boilerplate, and other columns are ignored.
    """
    host = extract_host("url")
    keyed_pages = pages.select(
        struct("page_id", "url").alias("page"),
        when(host.isNotNull(), xxhash64(host)).alias("host"),
        sanitize_utf8("html").alias("html"),
    )
    min_cohorts = greatest(
        F.count("*") / cohort_pages, F.sum(octet_length("html")) / cohort_bytes
    )
    large_hosts = (
        keyed_pages.groupBy("host")
        .agg(ceil(min_cohorts).alias("n_cohorts"))
        .filter("n_cohorts > 1")
    )
    large_hosts = materialize(large_hosts, "large-hosts")
    page_hash = xxhash64("page", "html")
    joined_pages = lookup_join(keyed_pages, large_hosts, ["host"], page_hash)
    n_cohorts = coalesce("n_cohorts", lit(1))
    # Without cleanup, Spark would keep the aggregation shuffle files on disk alongside the page shuffle.
    with override_conf(pages.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        boilerplate = find_host_constants(
            keyed_pages.filter("host IS NOT NULL").select("host", "html")
        )
        # Send the host's boilerplate keys once per cohort, in a header row whose null page sorts first.
        headers = boilerplate.join(large_hosts, "host", "left").select(
            "host",
            explode(sequence(lit(0), n_cohorts - 1)).alias("cohort"),
            array("by_page", "by_article").alias("constants"),
        )
        headers = materialize(headers, "constants")
    return (
        joined_pages.select(
            "host", pmod(page_hash, n_cohorts).alias("cohort"), "page", "html"
        )
        .unionByName(headers, allowMissingColumns=True)
        .repartition("host", "cohort")
        .sortWithinPartitions("host", "cohort", "page", "html")
        .mapInArrow(
            _extract_batches,
            keyed_pages.select("page", col("html").alias("text")).schema,
        )
        .select("page.*", "text")
    )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keyed_rows = (
        ((row["host"], row["cohort"], batch.field("page").type), row)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for row in batch[start : start + _ROWS_PER_BATCH].to_pylist()
    )
    for (host, _, key_type), cohort_rows in groupby(keyed_rows, itemgetter(0)):
        boilerplate = BoilerplateKeys(set(), set())
        parsed_pages = []
        duplicate_groups = groupby(
            (row for _, row in cohort_rows), itemgetter("page", "html", "constants")
        )
        for (key, html, header), duplicates in duplicate_groups:
            if header:
                boilerplate = BoilerplateKeys(*(set(texts or ()) for texts in header))
            else:
                parsed_pages.append((key, Page(html), sum(1 for _ in duplicates)))
        if not parsed_pages:
            continue
        keys, pages, counts = map(list, zip(*parsed_pages))
        host_template = None if host is None else PageTemplate(pages, boilerplate)
        texts = [
            (host_template or PageTemplate([page])).article(page) for page in pages
        ]
        extracted = pa.record_batch(
            {"page": pa.array(keys, key_type), "text": pa.array(texts)}
        )
        yield extracted
        for index, count in enumerate(counts):
            yield from (extracted[index : index + 1] for _ in range(count - 1))
