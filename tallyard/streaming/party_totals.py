"""Streaming national party totals for election night, where later files supersede earlier counts.

The streaming state holds each municipality's latest count, aggregated by party. When it changes,
the old totals are subtracted from the stored national table and the new ones added, so no vote row
is read twice. There is no watermark, because a recount may arrive at any time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    size,
    struct,
    transform,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.numeric import sum_or_zero
from tallyard.ingest.recounts import arrival_rank
from tallyard.operators.tables import union_all
from tallyard.scratch import materialize
from tallyard.sources import count_xml
from tallyard.sources.store import TableStore
from tallyard.streaming.sinks import CommitMetadata, start_stream

MUNICIPAL = "municipal_totals"
NATIONAL = "national_totals"


def start(
    files_df: DataFrame,
    staged_df: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the totals at `location`, seeded from `staged_df` on first run."""
    store = TableStore(staged_df.sparkSession, location)
    if NATIONAL not in store:
        counts_df = materialize(_aggregate_staged_votes(staged_df), "counts")
        store.commit(
            replace={
                MUNICIPAL: counts_df,
                NATIONAL: _merge_party_totals([_to_signed_deltas(counts_df, 1)]),
            }
        )

    ranked_count = struct(
        arrival_rank("latest").alias("rank"), _sum_votes_by_party().alias("parties")
    )
    latest_df = (
        count_xml.parse_valid_documents(files_df)
        .withColumn("lists", _sum_votes_by_list())
        .groupBy("gemeente_id")
        .agg(F.min(ranked_count)["parties"].alias("parties"))
    )
    return start_stream(latest_df, location, _write_batch, interval)


def read(spark: SparkSession, location: str) -> DataFrame:
    """Read each party's current votes, vote share and number of reporting municipalities."""
    totals_df = TableStore(spark, location).read(NATIONAL)
    return totals_df.withColumn(
        "share", try_divide("votes", totals_df.agg(F.sum("votes")).scalar())
    )


def _write_batch(batch: DataFrame, store: TableStore, notes: CommitMetadata) -> None:
    new_df = materialize(batch, "counts")
    old_df = store.read_latest(MUNICIPAL, "gemeente_id", among=new_df)
    totals_df = _merge_party_totals(
        [
            store.read(NATIONAL),
            _to_signed_deltas(new_df, 1),
            _to_signed_deltas(old_df, -1),
        ]
    )
    store.commit(replace={NATIONAL: totals_df}, append={MUNICIPAL: new_df}, notes=notes)
    store.compact(MUNICIPAL, "gemeente_id")


def _aggregate_staged_votes(staged_df: DataFrame) -> DataFrame:
    return (
        staged_df.groupBy("gemeente_id", "party_id")
        .agg(sum_or_zero("votes").alias("votes"))
        .groupBy("gemeente_id")
        .agg(collect_list(struct("party_id", "votes")).alias("parties"))
    )


def _sum_votes_by_list() -> Column:
    """Return the party id and vote total of each non-empty party list in a document."""
    party_lists = flatten(transform("stations.Selection", count_xml.split_party_lists))
    return transform(
        F.filter(party_lists, lambda party_list: size(party_list["candidates"]) > 0),
        lambda party_list: struct(
            party_list["party_id"].alias("party_id"),
            count_xml.sum_candidate_votes(party_list["candidates"]).alias("votes"),
        ),
    )


def _sum_votes_by_party() -> Column:
    """Sum the votes in a document's `lists` by party."""

    def sum_party_votes(party_id: Column) -> Column:
        matching_lists = F.filter(
            "lists", lambda party_list: party_list["party_id"].eqNullSafe(party_id)
        )
        votes = aggregate(
            matching_lists["votes"], lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return struct(party_id.alias("party_id"), votes.alias("votes"))

    return transform(array_distinct("lists.party_id"), sum_party_votes)


def _to_signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    return counts_df.select(inline("parties")).select(
        "party_id",
        (sign * col("votes")).alias("votes"),
        lit(sign).alias("n_municipalities"),
    )


def _merge_party_totals(dfs: list[DataFrame]) -> DataFrame:
    agg_exprs = [
        F.sum(column).alias(column) for column in ("votes", "n_municipalities")
    ]
    return (
        union_all(dfs)
        .groupBy("party_id")
        .agg(*agg_exprs)
        .filter("n_municipalities > 0")
    )
