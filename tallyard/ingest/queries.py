"""Ingest queries over a directory of input tables. Any writes go to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from tallyard.ingest import recounts, summaries
from tallyard.scratch import new_scratch_path
from tallyard.sources import count_xml, dataset
from tallyard.sources.staging import StagingArea


def create_scratch_staging(
    spark: SparkSession, data_dir: str, packed: bool = True
) -> StagingArea:
    """Create a staging area initialized from the `staged_votes` table, without copying its data."""
    staging = StagingArea(spark, new_scratch_path(spark, "staging"), packed)
    staging.adopt(dataset.get_table_path(data_dir, "staged_votes"))
    return staging


def flatten_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid count files into vote rows, each traceable to its position in the file."""
    return count_xml.explode_votes(
        count_xml.parse_valid_documents(dataset.count_files(spark, data_dir))
    )


def station_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ballot counts and turnout for each station in each valid count file."""
    files_df = dataset.count_files(spark, data_dir)
    return summaries.compute_turnout(
        count_xml.parse_valid_documents(files_df, votes=False)
    )


def recount_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that redelivered files would make to already staged municipalities."""
    return recounts.diff_recounts(
        dataset.count_files(spark, data_dir), dataset.staged_votes(spark, data_dir)
    )


def apply_recounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each municipality's latest count and report the action taken per municipality."""
    staging = create_scratch_staging(spark, data_dir)
    existing_df = staging.ledger().select("gemeente_id", lit(True).alias("was_staged"))
    recounts.upsert_counts(dataset.count_files(spark, data_dir), staging)
    action = (
        when(isnull("path"), "kept")
        .when(col("was_staged"), "replaced")
        .otherwise("inserted")
    )
    return (
        summaries.summarize_shards(staging)
        .join(existing_df, "gemeente_id", "left")
        .select(
            "gemeente_id",
            action.alias("action"),
            "path",
            "n_rows",
            "n_stations",
            "votes",
        )
    )
