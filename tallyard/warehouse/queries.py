"""Warehouse queries over a directory of input tables. Any writes go to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from tallyard.ingest.queries import create_scratch_staging
from tallyard.ingest.recounts import upsert_counts
from tallyard.operators.tables import union_all
from tallyard.scratch import materialize, new_scratch_path
from tallyard.sources import dataset
from tallyard.sources.candidate_csv import parse_overview_cells
from tallyard.sources.store import TableStore
from tallyard.warehouse import catalog, tables
from tallyard.warehouse.main_view import preview_main_view, compute_station_totals

PREVIEW_ROWS = 6


def derive_tables(spark: SparkSession, data_dir: str) -> tables.Tables:
    """Return the seven tables as lazy queries on the input tables, without writing them."""
    return tables.normalise(*_load_inputs(spark, data_dir))


def derive_tables_with_totals(
    spark: SparkSession, data_dir: str
) -> tuple[tables.Tables, DataFrame]:
    """Return the seven tables and the station totals.

    The staged rows are summarised in one eager pass, which every table but `vote` can reuse.
    """
    staged_df, *other_inputs = _load_inputs(spark, data_dir)
    summary_df = materialize(tables.summary(staged_df), "summary")
    return tables.normalise(
        staged_df, *other_inputs, summary_df
    ), compute_station_totals(summary_df)


def derive_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the candidate table, which does not require the postcode shapes."""
    party_df = tables.build_dimension(dataset.staged_votes(spark, data_dir), "party")
    return tables.candidate(
        parse_overview_cells(dataset.candidate_lists(spark, data_dir)), party_df
    )


def create_temp_warehouse(spark: SparkSession, data_dir: str) -> str:
    """Write the seven tables to a new scratch location and return its path."""
    store = TableStore(spark, new_scratch_path(spark, "warehouse"))
    catalog.write_warehouse(store, *_load_inputs(spark, data_dir))
    return store.location


def vote_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table of votes per station, party and list position."""
    return _materialise_table(
        "vote", tables.build_vote_table(dataset.staged_votes(spark, data_dir))
    )


def party_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the party dimension."""
    return _materialise_dimension(spark, data_dir, "party")


def kieskring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the electoral region dimension, with integer ids."""
    return _materialise_dimension(spark, data_dir, "kieskring")


def gemeente_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the municipality dimension, with string ids."""
    return _materialise_dimension(spark, data_dir, "gemeente")


def bureau_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the polling station dimension, with address and postcode."""
    return _materialise_dimension(spark, data_dir, "bureau")


def postcode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the postcode dimension, with population, area and centroid."""
    return _materialise_table(
        "postcode",
        tables.build_postcode_table(dataset.postcode_shapes(spark, data_dir)),
    )


def candidate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dimension of candidates by region, party and list position."""
    return _materialise_table("candidate", derive_candidates(spark, data_dir))


def publish_main_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse, register its views and return `main`."""
    catalog.open_warehouse(spark, create_temp_warehouse(spark, data_dir))
    return spark.table(catalog.MAIN_VIEW)


def describe_main_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema of `main` from a new session that opens the warehouse by location only."""
    new_session = spark.newSession()
    catalog.open_warehouse(new_session, create_temp_warehouse(spark, data_dir))
    return catalog.describe_table(spark, new_session.table(catalog.MAIN_VIEW))


def peek_main_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a few arbitrary rows of `main`, with totals computed over each entire station."""
    return preview_main_view(*derive_tables_with_totals(spark, data_dir), PREVIEW_ROWS)


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        dataset.staged_votes(spark, data_dir),
        parse_overview_cells(dataset.candidate_lists(spark, data_dir)),
        dataset.postcode_shapes(spark, data_dir),
    )


def _get_load_row_counts(store: TableStore, table_name: str) -> DataFrame:
    """Return a table's row counts before and after its latest load."""
    loads = store.loads(table_name)
    is_latest_load = col("load") == loads[-1]
    return store.read_loads(table_name, loads).agg(
        lit(table_name).alias("table_name"),
        count_if(~is_latest_load).alias("rows_before"),
        count_if(is_latest_load).alias("rows_added"),
        count("*").alias("rows_after"),
    )


def _materialise_dimension(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return _materialise_table(
        table_name,
        tables.build_dimension(dataset.staged_votes(spark, data_dir), table_name),
    )


def _materialise_table(table_name: str, df: DataFrame) -> DataFrame:
    store = TableStore(df.sparkSession, new_scratch_path(df.sparkSession, "warehouse"))
    catalog.write_tables(store, {table_name: df})
    return store.read(table_name)
