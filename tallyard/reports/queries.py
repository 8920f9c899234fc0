"""Report queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.reports import parties, people
from tallyard.sources.dataset import staged_votes
from tallyard.warehouse import catalog, tables
from tallyard.warehouse.main_view import build_main_view_for_sort
from tallyard.warehouse.queries import derive_candidates, derive_tables_with_totals


def station_party_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each party's votes, share and rank at every polling station."""
    return parties.compute_station_shares(staged_votes(spark, data_dir))


def results_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party totals and shares per municipality, per region and nationally."""
    return parties.rollup_party_votes(staged_votes(spark, data_dir))


def municipality_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each municipality's winning party, its margin and the effective number of parties."""
    return parties.find_municipal_winners(staged_votes(spark, data_dir))


def seat_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 150 seats by party, nationally and per municipality."""
    return parties.allocate_seats_by_area(staged_votes(spark, data_dir))


def votes_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's votes across the regions and positions at which they stand."""
    return people.sum_votes_by_person(
        staged_votes(spark, data_dir), derive_candidates(spark, data_dir)
    )


def elected_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who takes the 150 seats, and who of them owes theirs to preference votes."""
    return people.select_elected_candidates(
        staged_votes(spark, data_dir), derive_candidates(spark, data_dir)
    )


def gender_vote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each party's votes in each region, by the gender of the candidates."""
    return people.compute_gender_shares(
        staged_votes(spark, data_dir), derive_candidates(spark, data_dir)
    )


def top_preference_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most voted positions below the list leaders in each municipality."""
    return people.get_top_preferences(staged_votes(spark, data_dir))


def _load_vote_and_party(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    staged = staged_votes(spark, data_dir)
    return tables.build_vote_table(staged), tables.build_dimension(staged, "party")
