"""Incrementally maintained vote totals and leading party per station.

Running totals are kept in the stored table instead of Spark's state store, because they grow with
the number of stations. Each micro-batch is pre-aggregated by station and party before the shuffle,
and only the affected stations are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyard.scratch import materialize
from tallyard.sources.staging import StagingArea
from tallyard.sources.store import TableStore
from tallyard.streaming.sinks import CommitMetadata, start_stream
from tallyard.streaming.sources import stream_commits

TABLE = "station_totals"

_SUM_COLUMNS = ("n_rows", "n_counts", "votes")


def start(
    votes_df: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start updating the totals at `location` from a stream of vote rows, batched in any way."""

    def write_batch(
        batch_df: DataFrame, store: TableStore, notes: CommitMetadata
    ) -> None:
        _apply_deltas(_to_signed_deltas(batch_df, 1), store, notes)

    # Select explicitly, because Spark does not push column pruning through foreachBatch.
    projected_df = votes_df.select("bureau_id", "party_id", "votes")
    return start_stream(projected_df, location, write_batch, interval)


def start_totals_stream(
    spark: SparkSession,
    staging_location: str,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start updating the totals from a staging area, retracting rows superseded by recounts."""

    def write_batch(_: DataFrame, store: TableStore, notes: CommitMetadata) -> None:
        staging = StagingArea(store.spark, staging_location)
        offset = store.notes.get("staging_position", "")
        deltas_df = _to_signed_deltas(staging.votes(offset), 1).unionByName(
            _to_signed_deltas(staging.withdrawn(offset), -1)
        )
        _apply_deltas(deltas_df, store, {**notes, "staging_position": staging.position})

    return start_stream(
        stream_commits(spark, staging_location), location, write_batch, interval
    )


def read(spark: SparkSession, location: str) -> DataFrame:
    """Return the current totals, one row per station."""
    stations_df = TableStore(spark, location).read_latest(TABLE, "bureau_id")
    return stations_df.filter("n_rows > 0").drop("parties")


def _to_signed_deltas(votes_df: DataFrame, sign: int) -> DataFrame:
    return votes_df.select(
        "bureau_id",
        "party_id",
        lit(sign).alias("n_rows"),
        when(isnotnull("votes"), sign).alias("n_counts"),
        (col("votes").cast("bigint") * sign).alias("votes"),
    )


def _apply_deltas(
    deltas_df: DataFrame, store: TableStore, notes: CommitMetadata
) -> None:
    totals_df = _aggregate_by_station_party(deltas_df)
    if TABLE in store:
        totals_df = materialize(totals_df, "station-sums")
        affected_ids_df = totals_df.select("bureau_id").distinct()
        existing_df = store.read_latest(TABLE, "bureau_id", among=affected_ids_df)
        totals_df = _aggregate_by_station_party(
            totals_df.unionByName(existing_df.select("bureau_id", inline("parties")))
        )
    store.commit(append={TABLE: _aggregate_by_station(totals_df)}, notes=notes)
    store.compact(TABLE, "bureau_id")


def _aggregate_by_station_party(df: DataFrame) -> DataFrame:
    return df.groupBy("bureau_id", "party_id").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


def _aggregate_by_station(party_totals_df: DataFrame) -> DataFrame:
    votes = col("votes")
    is_eligible = isnotnull("party_id") & (votes > 0)
    leading_party = F.min(
        when(is_eligible, struct((-votes).alias("order"), "party_id", "votes"))
    )
    return party_totals_df.groupBy("bureau_id").agg(
        F.sum("n_rows").alias("n_rows"),
        when(F.sum("n_counts") > 0, F.sum("votes")).alias("bureau_votes"),
        leading_party["party_id"].alias("leading_party_id"),
        leading_party["votes"].alias("leading_votes"),
        collect_list(struct("party_id", *_SUM_COLUMNS)).alias("parties"),
    )
