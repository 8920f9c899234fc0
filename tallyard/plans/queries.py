"""End-to-end jobs that read a directory of input tables and write to scratch directories."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tallyard.ingest.queries import create_scratch_staging
from tallyard.ingest.recounts import upsert_counts
from tallyard.model.queries import WHAT_IF_POSITION
from tallyard.operators.tables import create_local_dataframe, union_all
from tallyard.plans.reports import analyse_endorsement, write_reports
from tallyard.scratch import new_scratch_path
from tallyard.sources import dataset
from tallyard.sources.candidate_csv import parse_overview_cells
from tallyard.sources.store import TableStore
from tallyard.warehouse.queries import create_temp_warehouse
from tallyard.warehouse.release import summarise_release

WHAT_IF_PARTY = "Getijdenunie"


def run_vote_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard reports, read them back and return their row, party and vote counts."""
    warehouse_path = create_temp_warehouse(spark, data_dir)
    report_store = write_reports(
        spark, warehouse_path, new_scratch_path(spark, "reports")
    )
    return union_all(
        _summarise_report(name, report_store.read(name)) for name in report_store.names
    )


def endorsement_analysis(
    spark: SparkSession,
    data_dir: str,
    party: str = WHAT_IF_PARTY,
    position: int = WHAT_IF_POSITION,
) -> DataFrame:
    """Estimate the endorsement effect and the votes it would add for one party's list position."""
    warehouse_path = create_temp_warehouse(spark, data_dir)
    endorsed_names = dataset.endorsed_names(spark, data_dir)
    output_path = new_scratch_path(spark, "model")
    return analyse_endorsement(
        spark, warehouse_path, endorsed_names, party, position, output_path
    ).read("what_if")


def _summarise_report(name: str, report: DataFrame) -> DataFrame:
    return report.withColumnRenamed("name", "party").agg(
        lit(name).alias("report"),
        count("*").alias("n_rows"),
        count_distinct("party").alias("n_parties"),
        F.sum("votes").alias("votes"),
    )
