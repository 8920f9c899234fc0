"""Reporting jobs that read the warehouse without modifying it and persist their results."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyard.audit import keys, stations
from tallyard.functions.names import NAME_PARTS
from tallyard.model import what_if
from tallyard.model.fitting import fit_model
from tallyard.model.frame import ModelFrame, flag_endorsed
from tallyard.reports import standard
from tallyard.sources.store import TableStore
from tallyard.warehouse.catalog import MAIN_VIEW, TOTALS, open_warehouse, read_tables
from tallyard.warehouse.main_view import build_main_view_for_sort


def write_reports(
    spark: SparkSession, warehouse_path: str, output_path: str
) -> TableStore:
    """Write the five standard reports, each in its own sort order, overwriting earlier versions."""
    source_store = TableStore(spark, warehouse_path)
    tables = open_warehouse(spark, warehouse_path)
    vote, party = tables["vote"], tables["party"]
    main_view = build_main_view_for_sort(
        tables, source_store.read(TOTALS) if TOTALS in source_store else None
    )
    store = TableStore(spark, output_path)
    store.commit(
        replace={
            "vote_preview": standard.preview(vote, party),
            "analysis_extract": standard.extract(main_view),
            "votes_per_position": standard.position_totals(vote, party),
            "position_profile": standard.position_chart(vote, party),
            "votes_per_party": standard.party_totals(vote, party),
        }
    )
    return store


def write_audit(
    spark: SparkSession, warehouse_path: str, output_path: str
) -> TableStore:
    """Write the key and station data quality checks, and the sample for a manual recount."""
    tables = read_tables(spark, warehouse_path)
    vote = tables["vote"]
    store = TableStore(spark, output_path)
    store.commit(
        replace={
            "duplicate_keys": keys.count_duplicate_keys(tables),
            "unmatched_keys": keys.count_unmatched_keys(tables),
            "ballot_completeness": stations.compute_ballot_completeness(
                vote, tables["candidate"]
            ),
            "copied_stations": stations.find_duplicate_results(vote),
            "outlier_stations": stations.find_outliers(vote),
            "audit_sample": stations.draw_audit_sample(vote),
        }
    )
    return store


def analyse_endorsement(
    spark: SparkSession,
    warehouse_path: str,
    endorsed_names: DataFrame,
    party: str,
    position: int,
    output_path: str,
) -> TableStore:
    """Estimate the endorsement effect from `endorsed_names` and simulate it for another candidate.

    Writes the model, coefficients, statistics and what_if tables to `output_path`.
    """
    open_warehouse(spark, warehouse_path)
    person_keys = ["party", "candidate_nr", *NAME_PARTS]
    frame = ModelFrame(
        spark.table(MAIN_VIEW),
        person_keys,
        lambda totals: flag_endorsed(totals, endorsed_names),
    )
    cells = frame.cells(likelihood=True)
    model = fit_model(cells)
    effect, std_error = model.effect()
    counterfactual = what_if.simulate_position(
        cells, party, position, math.exp(effect)
    ).select(
        lit(effect).alias("effect"),
        lit(std_error).alias("std_error"),
        lit(math.exp(effect)).alias("odds_ratio"),
        "*",
    )
    return model.save(
        spark,
        output_path,
        {"statistics": model.statistics(cells), "what_if": counterfactual},
    )
