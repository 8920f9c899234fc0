"""Deduplicate each municipality's count files by arrival time."""

from collections.abc import Mapping
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    every,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from tallyard.functions.numeric import null_to_zero
from tallyard.ingest.screening import screen_files
from tallyard.scratch import materialize
from tallyard.sources import count_xml
from tallyard.sources.staging import StagingArea

Preference = Literal["earliest", "latest"]

# Rows staged without a known source file are treated as older than any file.
_MIN_ARRIVAL_RANK = -(2**62)


def arrival_rank(prefer: Preference) -> Column:
    """Return a sort key that is lowest for the preferred file. Ties go to the lowest `path`."""
    arrival_time = coalesce(unix_micros("received_at"), lit(_MIN_ARRIVAL_RANK))
    return struct(
        {"earliest": arrival_time, "latest": -arrival_time}[prefer].alias("time"),
        "path",
    )


def upsert_counts(
    files_df: DataFrame,
    staging: StagingArea,
    prefer: Preference = "latest",
    notes: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Upsert each municipality's preferred valid file in a single commit and return the run log.

    Incoming files are also ranked against the current shard's source file, so the upsert is
    idempotent and independent of ingestion order. The selected file replaces all rows for its
    municipality. Log statuses are `loaded`, `superseded` and `rejected`.
    """
    parsed_df = count_xml.parse_documents(files_df.filter(count_xml.is_count_file()))
    documents_df = count_xml.materialize_documents(parsed_df)
    rank = arrival_rank(prefer)
    current_df = staging.ledger().select("gemeente_id", rank.alias("current"))
    selected_df = materialize(
        documents_df.filter(isnull("reason"))
        .groupBy("gemeente_id")
        .agg(F.min(rank).alias("best"))
        .join(current_df, "gemeente_id", "left")
        .filter(isnull("current") | (col("best") < col("current")))
        .select("gemeente_id", "best.path", isnotnull("current").alias("replaces")),
        "winners",
    )
    flagged_df = documents_df.join(selected_df.drop("gemeente_id"), "path", "left")
    is_selected = isnotnull("replaces")
    status = (
        when(is_selected, "loaded")
        .when(isnull("reason"), "superseded")
        .otherwise("rejected")
    )
    n_rows = null_to_zero(when(is_selected, col("n_rows")))
    log_df = flagged_df.select(
        "path", "gemeente_id", status.alias("status"), n_rows.alias("n_rows"), "reason"
    )
    loaded_df = flagged_df.filter(is_selected)
    staging.commit(
        count_xml.explode_votes(loaded_df),
        loaded_df,
        log_df,
        replaced=selected_df.filter("replaces"),
        notes=notes,
    )
    return log_df


def diff_recounts(files_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Diff each staged municipality's latest valid file against its staged rows.

    Returns one row per station, party and list position that was added, removed or changed. The
    two sides are unioned and aggregated, which takes one shuffle; a full outer join takes more.
    """
    staged_ids_df = materialize(
        staged_df.select("gemeente_id").distinct(), "staged-ids"
    )
    # Most files clearly belong to new municipalities, so filter them out before parsing.
    screened_df = screen_files(files_df, staged_ids_df).filter("is_staged IS NOT FALSE")
    recounts_df = count_xml.parse_valid_documents(screened_df).join(
        staged_ids_df, "gemeente_id", "left_semi"
    )
    documents_df = count_xml.materialize_documents(recounts_df)
    latest_df = documents_df.groupBy("gemeente_id").agg(
        F.min(arrival_rank("latest")).alias("best")
    )
    keys = ["gemeente_id", "bureau_id", "party_id", "candidate_nr"]
    new_df = count_xml.explode_votes(
        documents_df.join(latest_df.select("best.path"), "path", "left_semi")
    )
    old_df = staged_df.join(latest_df, "gemeente_id", "left_semi")

    is_new = col("is_new")
    change_type = (
        when(col("only_new"), "added")
        .when(col("only_old"), "removed")
        .when(~equal_null("old_votes", "new_votes"), "changed")
    )
    return (
        old_df.select(*keys, "votes", lit(False).alias("is_new"))
        .unionByName(new_df.select(*keys, "votes", lit(True).alias("is_new")))
        .groupBy(*keys)
        .agg(
            F.sum(when(~is_new, col("votes"))).alias("old_votes"),
            F.sum(when(is_new, col("votes"))).alias("new_votes"),
            every(is_new).alias("only_new"),
            every(~is_new).alias("only_old"),
        )
        .select(*keys, "old_votes", "new_votes", change_type.alias("change"))
        .filter(isnotnull("change"))
    )
