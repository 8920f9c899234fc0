"""Key uniqueness and referential integrity checks, since the warehouse enforces no constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from tallyard.functions.numeric import sum_or_zero
from tallyard.functions.text import parse_integer
from tallyard.operators.joins import with_group_aggregates
from tallyard.operators.tables import union_all
from tallyard.scratch import materialize
from tallyard.warehouse.tables import PRIMARY_KEYS, DIMENSION_SOURCE_COLUMNS, Tables

# Join keys for each lookup table in the `main` view.
LOOKUP_KEYS = {
    "kieskring": ("kieskring_id",),
    "gemeente": ("gemeente_id",),
    "bureau": ("bureau_id",),
    "party": ("party_id",),
    "candidate": ("kieskring_id", "party_id", "candidate_nr"),
    "postcode": ("postcode",),
}


def count_duplicate_keys(tables: Tables) -> DataFrame:
    """Count the rows in each table whose primary key contains a null or is duplicated."""
    return union_all(
        _summarize_duplicates(name, tables[name], key_cols)
        for name, key_cols in PRIMARY_KEYS.items()
    )


def count_unmatched_keys(tables: Tables) -> DataFrame:
    """Count the source rows with zero, one or multiple matches for each join in `main`.

    Postcodes are joined to stations. The other five lookups are joined to vote rows and share two
    pre-aggregated row counts.
    """
    vote_df = tables["vote"].withColumn("kieskring_id", parse_integer("kieskring_id"))
    station_counts_df = materialize(
        _count_by(vote_df, ["gemeente_id", "bureau_id"], "n"), "places"
    )
    candidate_counts_df = materialize(
        _count_by(vote_df, LOOKUP_KEYS["candidate"], "n"), "slots"
    )
    source_counts = {
        **dict.fromkeys(["gemeente", "bureau"], station_counts_df),
        **dict.fromkeys(["kieskring", "party", "candidate"], candidate_counts_df),
        "postcode": _count_by(tables["bureau"], ["postcode"], "n"),
    }
    return union_all(
        _summarize_lookup_matches(name, source_counts[name], tables[name])
        for name in LOOKUP_KEYS
    )


def find_conflicting_names(staged_df: DataFrame) -> DataFrame:
    """Return each name and its vote row count for ids that were staged with multiple names.

    Each extra name duplicates the id's rows in `main`. The rare name is usually the one to correct.
    """
    typed_df = staged_df.withColumn("kieskring_id", parse_integer("kieskring_id"))
    names_df = union_all(
        _count_by(
            typed_df.dropna(subset=key_col), [key_col, name_col], "n_rows"
        ).select(
            lit(dimension).alias("dimension"),
            col(key_col).cast("string").alias("id"),
            col(name_col).alias("name"),
            "n_rows",
        )
        for dimension, (key_col, name_col) in DIMENSION_SOURCE_COLUMNS.items()
    )
    names_df = materialize(names_df, "names")
    name_counts_df = with_group_aggregates(
        names_df, ["dimension", "id"], n_names=count("*")
    )
    return name_counts_df.filter("n_names > 1")


def _summarize_duplicates(
    table_name: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    has_null = _has_null(key_cols)
    return _count_by(df, key_cols, "n").agg(
        lit(table_name).alias("table_name"),
        sum_or_zero("n").alias("n_rows"),
        sum_or_zero("n", where=has_null).alias("n_null_key"),
        count_if(~has_null & (col("n") > 1)).alias("n_repeated_keys"),
        sum_or_zero(col("n") - 1, where=~has_null).alias("n_surplus_rows"),
    )


def _summarize_lookup_matches(
    table_name: str, source_counts_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    join_keys = LOOKUP_KEYS[table_name]
    lookup_keys_df = lookup_df.select(*PRIMARY_KEYS[table_name]).toDF(*join_keys)
    has_null = _has_null(join_keys)
    n_matches = col("matches")
    return (
        source_counts_df.groupBy(*join_keys)
        .agg(F.sum("n").alias("n"))
        .join(_count_by(lookup_keys_df, join_keys, "matches"), list(join_keys), "left")
        .agg(
            lit(table_name).alias("lookup"),
            sum_or_zero("n").alias("n_rows"),
            sum_or_zero("n", where=has_null).alias("n_null_key"),
            sum_or_zero("n", where=~has_null & n_matches.isNull()).alias("n_unmatched"),
            sum_or_zero("n", where=n_matches == 1).alias("n_single"),
            sum_or_zero("n", where=n_matches > 1).alias("n_multiple"),
        )
    )


def _count_by(df: DataFrame, key_cols: Sequence[str], count_col: str) -> DataFrame:
    return df.groupBy(*key_cols).agg(count("*").alias(count_col))


def _has_null(key_cols: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{column} IS NULL" for column in key_cols))
