"""Summary statistics for count documents and staged shards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, get, when

from tallyard.functions.numeric import null_to_zero
from tallyard.functions.text import parse_integer
from tallyard.sources import count_xml
from tallyard.sources.staging import StagingArea

# Reason codes for rejected ballots, which count for no candidate.
INVALID, BLANK = "ongeldig", "blanco"


def compute_turnout(documents_df: DataFrame) -> DataFrame:
    """Return each station's reported ballot counts and turnout (all ballots / `voters_called`)."""
    stations_df = count_xml.explode_stations(documents_df).select(
        "path",
        "station_nr",
        "gemeente_id",
        "bureau_id",
        "bureau",
        _parse_count(col("station.Cast")).alias("voters_called"),
        _parse_count(col("station.TotalCounted")).alias("valid_votes"),
        _rejected_ballots(INVALID).alias("invalid_votes"),
        _rejected_ballots(BLANK).alias("blank_votes"),
    )
    voters_called = col("voters_called")
    total_ballots = (
        col("valid_votes").cast("bigint") + col("invalid_votes") + col("blank_votes")
    )
    return stations_df.withColumn(
        "turnout", when(voters_called > 0, total_ballots / voters_called)
    )


def summarize_shards(staging: StagingArea, after: str = "") -> DataFrame:
    """Return each staged municipality's source file (if known) and row, station and vote counts.

    If the bookmark `after` is given, only newer shards are read and counted.
    """
    stats_df = (
        staging.votes(after)
        .groupBy("gemeente_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("bureau_id").alias("n_stations"),
            F.sum("votes").alias("votes"),
        )
    )
    summary_df = staging.ledger().join(stats_df, "gemeente_id", "left")
    return summary_df.withColumns(
        {column: null_to_zero(column) for column in ("n_rows", "n_stations")}
    )


def _rejected_ballots(reason_code: str) -> Column:
    def has_reason(votes: Column) -> Column:
        return count_xml.trim_to_null(votes["_ReasonCode"]) == reason_code

    return _parse_count(get(F.filter("station.RejectedVotes", has_reason), 0))


def _parse_count(element: Column) -> Column:
    return parse_integer(count_xml.extract_text(element))
