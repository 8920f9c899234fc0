"""Test the physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, spark_partition_id, when

from tallyard.audit import queries as audit
from tallyard.candidates.queries import resolve_archived_lists
from tallyard.model.frame import ModelFrame
from tallyard.operators.joins import with_group_aggregates
from tallyard.scratch import materialize
from tallyard.sources import count_xml, dataset
from tallyard.sources.store import TableStore
from tallyard.warehouse import catalog
from tallyard.warehouse.main_view import Lookups, build_station_lookup
from tallyard.warehouse.queries import peek_main_view, create_temp_warehouse
from tests.support.fixtures import get_data_set_path


@pytest.fixture(scope="module")
def data_dir() -> str:
    return str(get_data_set_path("sf0.01"))


@pytest.fixture(scope="module")
def warehouse(spark, data_dir) -> str:
    return create_temp_warehouse(spark, data_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_flattening_parses_xml_once_without_shuffle_or_python_udf(
    spark, data_dir, plan_of
):
    files_df = spark.read.parquet(dataset.get_table_path(data_dir, "count_files"))
    plan = plan_of(count_xml.explode_votes(count_xml.parse_valid_documents(files_df)))
    assert plan.count("from_xml(") == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query", [audit.check_contest_totals, audit.check_party_subtotals]
)
def test_document_checks_parse_xml_once(spark, data_dir, plan_of, query):
    assert plan_of(query(spark, data_dir)).count("from_xml(") == 1


def test_overviews_are_split_into_lines_and_cells_once(spark, data_dir, plan_of):
    plan = plan_of(resolve_archived_lists(spark, data_dir))
    assert plan.count("regexp_extract_all(content") == 1
    assert plan.count("split(line") == 1


def test_main_view_filter_is_pushed_down_to_vote_scans(spark, warehouse, plan_of):
    catalog.open_warehouse(spark, warehouse)
    plan = plan_of(spark.table("main").where("gemeente_id = '0777'"), "formatted")
    vote_scan_filters = re.findall(r"(.*)\nReadSchema: .*votes:", plan)
    assert len(vote_scan_filters) == 2
    assert all("EqualTo(gemeente_id,0777)" in filters for filters in vote_scan_filters)
    assert not re.search("Cartesian|NestedLoop|Python|Aggregate", plan)


@pytest.mark.parametrize(
    "query, n_scans",
    [(peek_main_view, 0)],
)
def test_main_view_scans_staged_votes_at_most_once_after_summary(
    spark, data_dir, plan_of, query, n_scans
):
    assert (
        plan_of(query(spark, data_dir), "formatted").count("staged_votes.parquet")
        == n_scans
    )


@pytest.fixture
def session(spark):
    """Return a session with lowered size thresholds so Spark treats the test data as large."""
    scaled_session = spark.newSession()
    scaled_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scaled_session.conf.set("spark.sql.shuffle.partitions", "32")
    scaled_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    scaled_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    scaled_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    scaled_session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return scaled_session


def assert_null_key_not_skewed(df, key: str) -> None:
    pdf = df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    null_key_partitions = pdf.task[pdf[key].isna()]
    assert len(null_key_partitions) > len(pdf) / 4
    assert null_key_partitions.value_counts().max() < len(null_key_partitions) / 2


def test_group_aggregates_join_splits_skewed_key_across_partitions(session):
    skewed_df = session.range(0, 60_000, 1, 16).selectExpr(
        "id", "if(id % 3 > 0, id, NULL) AS k"
    )
    assert_null_key_not_skewed(
        with_group_aggregates(skewed_df, ["k"], size=count("*")), "k"
    )


def test_totals_join_splits_skewed_station_across_partitions(session, warehouse):
    tables = catalog.read_tables(session, warehouse)
    is_hot_key = pmod(F.hash(*tables["vote"].columns), lit(3)) == 0
    skewed_votes_df = tables["vote"].withColumns(
        {key: when(~is_hot_key, col(key)) for key in ("bureau_id", "party_id")}
    )
    tables["vote"] = materialize(skewed_votes_df.repartition(16), "vote")

    joined_df = Lookups.of(tables, ["party_votes", "bureau_votes"]).by_place(
        tables["vote"]
    )
    assert_null_key_not_skewed(joined_df, "bureau_id")


def test_skewed_municipality_is_joined_across_partitions_without_aqe(
    session, warehouse, plan_of
):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    tables = catalog.open_warehouse(session, warehouse)
    plan = plan_of(session.table("main").groupBy("gemeente_id").count())
    municipality_shuffle_inputs = re.findall(
        r"hashpartitioning\(gemeente_id#\d+, \d+\).*\n(.*)", plan
    )
    assert [
        "partial_count" in child_node for child_node in municipality_shuffle_inputs
    ] == [True]

    lookup_df = build_station_lookup(
        tables, TableStore(session, warehouse).read(catalog.TOTALS)
    )
    pdf = lookup_df.select("gemeente_id", spark_partition_id().alias("task")).toPandas()
    assert pdf.task[pdf.gemeente_id == "0777"].value_counts(normalize=True).max() < 0.25


def test_model_frame_does_not_shuffle_votes_when_lookups_are_small(
    spark, data_dir, warehouse, plan_of
):
    model_frame = ModelFrame.of(
        catalog.read_tables(spark, warehouse), dataset.endorsed_names(spark, data_dir)
    )
    assert "hashpartitioning" not in plan_of(model_frame.counts)
