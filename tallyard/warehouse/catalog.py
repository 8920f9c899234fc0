"""Read and write the warehouse, and register its tables and `main` as temporary views."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyard.functions.numeric import sum_or_zero
from tallyard.operators.joins import broadcast_if_small, join_null_safe
from tallyard.operators.tables import (
    create_local_dataframe,
    estimate_partition_count,
    union_all,
)
from tallyard.scratch import materialize
from tallyard.sources.staging import drop_superseded_rows
from tallyard.sources.store import TableStore
from tallyard.warehouse.main_view import main_view, compute_station_totals
from tallyard.warehouse.tables import TABLE_NAMES, Tables, normalise, summary

MAIN_VIEW = "main"

# Auxiliary tables. SUMMARY aggregates the staged rows so that merges need not scan the stored votes.
# TOTALS does the same for a filtered `main`. RECOUNTED lists the municipalities in each recount.
SUMMARY = "summary"
TOTALS = "station_totals"
RECOUNTED = "recounted"

_TABLES_SORTED_BY_ID = ("party", "kieskring", "gemeente")


def write_tables(
    store: TableStore, tables: Tables, notes: Mapping[str, Any] | None = None
) -> None:
    """Write tables as Parquet, atomically replacing the previous versions once all are written."""
    sorted_tables = {
        name: df.orderBy(asc_nulls_last("id")) if name in _TABLES_SORTED_BY_ID else df
        for name, df in tables.items()
    }
    store.commit(replace=sorted_tables, notes=notes)


def write_warehouse(
    store: TableStore,
    staged_df: DataFrame,
    overview_df: DataFrame | None,
    shapes_df: DataFrame | None,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Write the warehouse tables, summary and station totals, scanning the staged rows twice."""
    summary_df = summary(staged_df).persist()
    try:
        tables = normalise(staged_df, overview_df, shapes_df, summary_df)
        write_tables(
            store,
            {**tables, SUMMARY: summary_df, TOTALS: compute_station_totals(summary_df)},
            notes,
        )
    finally:
        summary_df.unpersist()


def read_current_tables(
    store: TableStore, table_names: Sequence[str] = TABLE_NAMES
) -> Tables:
    """Read the given tables, excluding vote rows superseded by merged recounts."""
    tables = {name: store.read(name) for name in table_names}
    vote_loads = store.loads("vote")
    if recount_loads := [
        load for load in store.loads(RECOUNTED) if load > vote_loads[0]
    ]:
        votes_df = store.read_loads("vote", vote_loads)
        recounted_df = store.read_loads(RECOUNTED, recount_loads)
        tables["vote"] = drop_superseded_rows(votes_df, recounted_df).drop("load")
    return tables


def read_tables(spark: SparkSession, location: str) -> Tables:
    """Read the seven warehouse tables stored at `location`."""
    return read_current_tables(TableStore(spark, location))


def register_views(tables: Tables, totals_df: DataFrame | None = None) -> None:
    """Create or replace temporary views for the tables and `main` in their session."""
    for name, df in {**tables, MAIN_VIEW: main_view(tables, totals_df)}.items():
        df.createOrReplaceTempView(name)


def open_warehouse(spark: SparkSession, location: str) -> Tables:
    """Register a stored warehouse in this session for `spark.table` and SQL. Nothing is written."""
    store = TableStore(spark, location)
    tables = read_current_tables(store)
    register_views(tables, store.read(TOTALS) if TOTALS in store else None)
    return tables


def describe_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Return the schema of `df`, one row per column. `df` may belong to another session."""
    columns = [
        (ordinal, field.name, field.dataType.simpleString(), field.nullable)
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    schema = "ordinal int, column_name string, data_type string, is_nullable boolean"
    return create_local_dataframe(spark, columns, schema)


def profile_tables(tables: Tables) -> DataFrame:
    """Return each column's data type, null count and distinct count, using one scan per column."""
    return union_all(
        _profile_column(name, df, ordinal)
        for name, df in tables.items()
        for ordinal in range(1, len(df.columns) + 1)
    )


def get_changed_municipalities(store: TableStore) -> DataFrame:
    """Return each `gemeente_id` with vote rows added or retracted since the last full build.

    Stored files are immutable, so all other municipalities are unchanged since that build.
    """
    base_load = store.loads("vote")[0]
    changed_dfs = [create_local_dataframe(store.spark, [], "gemeente_id string")]
    for name in ("vote", RECOUNTED):
        if incremental_loads := [
            load for load in store.loads(name) if load > base_load
        ]:
            changed_dfs.append(
                store.read_loads(name, incremental_loads).select("gemeente_id")
            )
    return materialize(union_all(changed_dfs).distinct(), "merged")


def diff_tables(
    before: Tables, after: Tables, changed_ids_df: DataFrame | None = None
) -> DataFrame:
    """Count the rows removed and added per table, including duplicates, and the new vote total.

    If `changed_ids_df` from `get_changed_municipalities` is given, the vote rows of all other
    municipalities are counted without a shuffle.
    """

    def diff_table(name: str) -> DataFrame:
        columns = after[name].columns
        is_new = col("is_new")
        delta = col("gain")
        combined_df = before[name].withColumn("is_new", lit(False))
        compared_df = combined_df = combined_df.unionByName(
            after[name].withColumn("is_new", lit(True))
        )
        if name == "vote" and changed_ids_df is not None:
            filter_keys_df = broadcast_if_small(changed_ids_df)
            compared_df = join_null_safe(
                combined_df, filter_keys_df, ["gemeente_id"], "left_semi"
            )
        # Repartition first: with few duplicates, partial aggregation would buffer a whole split.
        deltas_df = (
            compared_df.repartition(estimate_partition_count(compared_df), *columns)
            .groupBy(*columns)
            .agg(F.sum(when(is_new, 1).otherwise(-1)).alias("gain"))
        )
        change_counts_df = deltas_df.agg(
            sum_or_zero(-delta, where=delta < 0).alias("rows_removed"),
            sum_or_zero(delta, where=delta > 0).alias("rows_added"),
        )
        votes_after = (
            sum_or_zero("votes", where=is_new) if name == "vote" else lit(None)
        )
        row_counts_df = combined_df.agg(
            lit(name).alias("table_name"),
            count_if(~is_new).alias("rows_before"),
            count_if(is_new).alias("rows_after"),
            votes_after.cast("bigint").alias("votes_after"),
        )
        return row_counts_df.crossJoin(change_counts_df).select(
            "table_name",
            "rows_before",
            "rows_removed",
            "rows_added",
            "rows_after",
            "votes_after",
        )

    return union_all(map(diff_table, after))


def _profile_column(table_name: str, df: DataFrame, ordinal: int) -> DataFrame:
    column, data_type = df.dtypes[ordinal - 1]
    should_count_distinct = data_type != "double"
    value = col(column) if should_count_distinct else when(isnotnull(column), True)
    value_counts_df = df.groupBy(value.alias("value")).count()
    return value_counts_df.agg(
        lit(table_name).alias("table_name"),
        lit(column).alias("column_name"),
        lit(ordinal).alias("ordinal"),
        lit(data_type).alias("data_type"),
        sum_or_zero("count").alias("n_rows"),
        sum_or_zero("count", where=isnull("value")).alias("n_null"),
        when(lit(should_count_distinct), count("value")).alias("n_distinct"),
    )
