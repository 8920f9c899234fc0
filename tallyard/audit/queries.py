"""Audit queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.audit import documents, keys, stations
from tallyard.sources.count_xml import parse_valid_documents
from tallyard.sources.dataset import count_files, staged_votes
from tallyard.warehouse.queries import derive_candidates, derive_tables


def check_party_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find party subtotals in the count files that differ from the sum of their candidates."""
    return documents.find_party_subtotal_mismatches(
        parse_valid_documents(count_files(spark, data_dir))
    )


def check_station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station totals in the count files that differ from the sum of their candidates."""
    return documents.find_station_total_mismatches(
        parse_valid_documents(count_files(spark, data_dir))
    )


def check_contest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipal party totals in the count files that differ from the sum over stations."""
    files_df = count_files(spark, data_dir)
    return documents.find_contest_total_mismatches(
        parse_valid_documents(files_df, totals=True)
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate primary keys in each of the seven tables."""
    return keys.count_duplicate_keys(derive_tables(spark, data_dir))


def check_unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and multiple matches for each join in the `main` view."""
    return keys.count_unmatched_keys(derive_tables(spark, data_dir))


def check_conflicting_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find party, region, municipality and station ids that were staged with multiple names."""
    return keys.find_conflicting_names(staged_votes(spark, data_dir))


def check_ballot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's missing and unlisted positions against its region's candidate lists."""
    candidate_df = derive_candidates(spark, data_dir)
    return stations.compute_ballot_completeness(
        staged_votes(spark, data_dir), candidate_df
    )


def check_copied_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct stations that report identical vote counts."""
    return stations.find_duplicate_results(staged_votes(spark, data_dir))


def outlier_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-level party shares that deviate strongly from the rest of the municipality."""
    return stations.find_outliers(staged_votes(spark, data_dir))


def station_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of one in twenty stations, stratified by municipality."""
    return stations.draw_audit_sample(staged_votes(spark, data_dir))
