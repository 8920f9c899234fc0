"""Build a copy of the warehouse with primary keys enforced and violating rows quarantined.

A row is quarantined if its key contains a null (`null_key`), if it is an exact duplicate
(`repeat`), or if it shares its key with a different row after deduplication (`conflict`). All
conflicting votes, stations and candidates are quarantined, since there is no way to tell which is
correct. For conflicting spellings of a name, the most frequent one is kept.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    equal_null,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tallyard.functions.text import parse_integer
from tallyard.jobs import run_concurrently
from tallyard.operators.joins import broadcast_if_small, join_null_safe
from tallyard.operators.tables import union_all
from tallyard.scratch import materialize
from tallyard.sources.store import TableStore
from tallyard.warehouse import catalog
from tallyard.warehouse.main_view import compute_station_totals
from tallyard.warehouse.tables import (
    PRIMARY_KEYS,
    DIMENSION_SOURCE_COLUMNS,
    TABLE_NAMES,
    Tables,
)

ID_NAME_TABLES = ("party", "kieskring", "gemeente")

_STATION_PARTY_KEY = ("bureau_id", "party_id")


class KeyConstraintError(RuntimeError):
    """Raised when a warehouse that should be clean violates a key constraint."""


def get_quarantine_table_name(table_name: str) -> str:
    """Return the name of the table that holds the full quarantined rows and their `reason`."""
    return f"{table_name}_quarantine"


def write_clean_copy(source: TableStore, target: TableStore) -> None:
    """Write the seven clean tables and their quarantine tables to `target` in a single commit."""
    tables = catalog.read_current_tables(source)
    summary_df = source.read(catalog.SUMMARY)
    violations_df = broadcast_if_small(
        materialize(_find_vote_key_violations(tables["vote"]), "broken-lists")
    )
    valid_votes_df = join_null_safe(
        tables["vote"], violations_df, _STATION_PARTY_KEY, "left_anti"
    )
    tables["vote"] = join_null_safe(
        tables["vote"], violations_df, _STATION_PARTY_KEY, "left_semi"
    )

    def classify_table(name: str) -> DataFrame:
        return materialize(
            _classify_rows(name, tables[name], summary_df), f"{name}-verdicts"
        )

    outputs = {}
    for name, classified_df in run_concurrently(
        source.spark, classify_table, TABLE_NAMES
    ).items():
        columns = tables[name].columns
        exploded_df = classified_df.filter("copies > 1 OR verdict IS NOT NULL").select(
            "*", explode(sequence(lit(1), "copies")).alias("copy")
        )
        reason = expr("if(copy = 1 OR verdict = 'null_key', verdict, 'repeat')").alias(
            "reason"
        )
        outputs[name] = classified_df.filter("verdict IS NULL").select(*columns)
        outputs[get_quarantine_table_name(name)] = exploded_df.select(
            *columns, reason
        ).dropna(subset="reason")
    outputs["vote"] = valid_votes_df.unionByName(outputs["vote"])
    catalog.write_tables(
        target, {**outputs, catalog.TOTALS: compute_station_totals(outputs["vote"])}
    )


def validate_keys(tables: Tables, main_df: DataFrame) -> None:
    """Raise KeyConstraintError unless all keys are valid and `main` has one row per vote row."""
    violations_df = union_all(
        _find_key_violations(name, tables[name]).select(lit(name).alias("name"))
        for name in TABLE_NAMES
    )
    if invalid_tables := sorted(row.name for row in violations_df.distinct().collect()):
        raise KeyConstraintError(
            f"the key does not hold in {', '.join(invalid_tables)}"
        )
    if main_df.count() != tables["vote"].count():
        raise KeyConstraintError("main does not have one row per vote row")


def summarise_quarantine(store: TableStore) -> DataFrame:
    """Count quarantined rows by table, reason and key, with the name kept for each conflict."""

    def summarise_table(name: str) -> DataFrame:
        primary_key = PRIMARY_KEYS[name]
        quarantine_df = store.read(get_quarantine_table_name(name))
        kept_name = lit(None).cast("string")
        if name in ID_NAME_TABLES:
            quarantine_df = quarantine_df.drop("name").join(
                store.read(name), "id", "left"
            )
            kept_name = when(col("reason") == "conflict", col("name"))
        key_parts = [
            coalesce(col(column).cast("string"), lit("NA")) for column in primary_key
        ]
        row_key = concat_ws("|", *key_parts).alias("row_key")
        aggregations = [count("*").alias("n_rows"), F.max(kept_name).alias("kept_name")]
        return quarantine_df.groupBy(
            lit(name).alias("table_name"), "reason", row_key
        ).agg(*aggregations)

    return union_all(map(summarise_table, TABLE_NAMES))


def _find_key_violations(table_name: str, df: DataFrame) -> DataFrame:
    """Return the primary key violations in `df`. The result is empty only if there are none."""
    if table_name == "vote":
        return _find_vote_key_violations(df)
    primary_key = PRIMARY_KEYS[table_name]
    is_violation = " OR ".join(
        ["count > 1", *(f"{column} IS NULL" for column in primary_key)]
    )
    return df.groupBy(*primary_key).count().filter(is_violation)


def _find_vote_key_violations(votes_df: DataFrame) -> DataFrame:
    """Return the station and party of vote rows with a duplicate or null key. Pairs may repeat.

    List positions are aggregated into 64-bit bitmaps, so bitmaps are shuffled instead of individual
    rows. A group has a duplicate position exactly when it has more rows than set bits.
    """
    n_positions = expr("bit_count(bit_or(shiftleft(1L, candidate_nr & 63)))")
    return (
        votes_df.groupBy(*_STATION_PARTY_KEY, shiftright("candidate_nr", 6))
        .agg(equal_null(count("*"), n_positions).alias("is_sound"))
        .filter("NOT is_sound OR bureau_id IS NULL OR party_id IS NULL")
        .select(*_STATION_PARTY_KEY)
    )


def _classify_rows(table_name: str, df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding their count (`copies`) and a quarantine reason (`verdict`).

    `verdict` applies to the first occurrence of a row, and is null if that row is kept.
    """
    primary_key = PRIMARY_KEYS[table_name]
    has_null_key = expr(" OR ".join(f"{column} IS NULL" for column in primary_key))
    # Salt null keys to avoid skew: these rows cannot conflict, and could be too many for one task.
    key_window = Window.partitionBy(
        *primary_key, when(has_null_key, xxhash64(*df.columns))
    )
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    is_conflict = count("*").over(key_window) > 1
    if table_name in ID_NAME_TABLES:
        distinct_df = join_null_safe(
            distinct_df, _count_id_name_pairs(table_name, summary_df), ["id", "name"]
        )
        frequency_window = key_window.orderBy(desc("uses"), asc_nulls_last("name"))
        is_conflict = row_number().over(frequency_window) > 1
    return distinct_df.withColumn(
        "verdict", when(has_null_key, "null_key").when(is_conflict, "conflict")
    )


def _count_id_name_pairs(table_name: str, summary_df: DataFrame) -> DataFrame:
    """Count the staged rows for each (id, name) pair."""
    pairs_df = summary_df.select(*DIMENSION_SOURCE_COLUMNS[table_name], "n_rows").toDF(
        "id", "name", "n_rows"
    )
    if table_name == "kieskring":
        pairs_df = pairs_df.withColumn("id", parse_integer("id"))
    return pairs_df.groupBy("id", "name").agg(F.sum("n_rows").alias("uses"))
