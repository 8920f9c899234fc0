"""Reconcile the totals stated in count files against the votes they contain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    equal_null,
    inline,
    isnotnull,
    posexplode,
    size,
    when,
)

from tallyard.functions.numeric import sum_or_zero
from tallyard.functions.text import parse_integer
from tallyard.sources import count_xml


def find_party_subtotal_mismatches(documents_df: DataFrame) -> DataFrame:
    """Return station-level party subtotals that are missing or differ from the candidate sum."""
    return (
        count_xml.explode_party_lists(documents_df)
        .withColumn("counted", count_xml.sum_candidate_votes(col("candidates")))
        .filter(~equal_null("stated", "counted"))
        .select(
            "path",
            "station_nr",
            "selection_nr",
            "bureau_id",
            "party_id",
            "stated",
            "counted",
        )
    )


def find_station_total_mismatches(documents_df: DataFrame) -> DataFrame:
    """Return stations whose valid vote total is missing or differs from the candidate sum."""
    candidates = count_xml.extract_candidate_selections(array("station"))
    return (
        count_xml.explode_stations(documents_df)
        .withColumn(
            "stated", parse_integer(count_xml.extract_text(col("station.TotalCounted")))
        )
        .withColumn("counted", count_xml.sum_candidate_votes(candidates))
        .filter(~equal_null("stated", "counted"))
        .select("path", "station_nr", "bureau_id", "stated", "counted")
    )


def find_contest_total_mismatches(documents_df: DataFrame) -> DataFrame:
    """Return municipal party totals that are missing or differ from the sum over stations.

    The documents must have been parsed with `totals=True`.
    """
    # Explode the totals together with the stations so that each file is parsed only once.
    sections = array_prepend("stations.Selection", col("totals"))
    is_total = col("section") == 0
    counted_votes = sum_or_zero(
        count_xml.sum_candidate_votes(col("candidates")), where=~is_total
    )
    return (
        documents_df.select(
            "path", "gemeente_id", posexplode(sections).alias("section", "rows")
        )
        .select(
            "path",
            "gemeente_id",
            "section",
            inline(count_xml.split_party_lists(col("rows"))),
        )
        .filter(isnotnull("party_id") & (is_total | (size("candidates") > 0)))
        .groupBy("path", "party_id", "gemeente_id")
        .agg(
            F.sum(when(is_total, col("stated"))).alias("stated"),
            counted_votes.alias("counted"),
        )
        .filter(~equal_null("stated", "counted"))
        .withColumn("difference", col("stated") - col("counted"))
    )
