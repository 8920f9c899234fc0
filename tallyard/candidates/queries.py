"""Queries on the archive of candidate overviews, over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.candidates import lists, people
from tallyard.functions.names import NAME_PARTS
from tallyard.sources import dataset
from tallyard.sources.candidate_csv import parse_overview_files


def candidate_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stable id of every name in the archive."""
    return people.assign_name_ids(_load_entries(spark, data_dir))


def resolve_archived_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates for each region, party and position in every archived election."""
    return lists.resolve_lists(
        _load_entries(spark, data_dir), election=["path"]
    ).select("path", "kieskring_id", "party", "candidate_nr", "list_kind", *NAME_PARTS)


def link_candidates_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign person keys that merge spelling variants and separate people with the same name."""
    files_df = dataset.candidate_files(spark, data_dir)
    return people.link_people(
        parse_overview_files(files_df, people.MATCH_ATTRIBUTE_HEADERS)
    )


def _load_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return lists.deduplicate_entries(
        parse_overview_files(dataset.candidate_files(spark, data_dir))
    )
