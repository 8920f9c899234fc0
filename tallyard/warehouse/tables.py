"""Build the `vote` fact table and its six dimension tables.

Primary keys are not enforced. An id that appears with two names keeps both rows, so the conflict
surfaces in the data quality checks instead of being resolved silently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from tallyard.candidates.lists import deduplicate_entries, resolve_lists
from tallyard.functions.geometry import area_and_centroid
from tallyard.functions.names import NAME_PARTS, person_id
from tallyard.functions.text import (
    parse_integer,
    extract_station_location,
    extract_station_postcode,
)
from tallyard.operators.joins import join_null_safe

Tables = dict[str, DataFrame]

# Sentinel value for a suppressed population count.
SUPPRESSED_POPULATION = -99997

# The (id, name) staging columns that each dimension is built from.
DIMENSION_SOURCE_COLUMNS = {
    "party": ("party_id", "party"),
    "kieskring": ("kieskring_id", "kieskring"),
    "gemeente": ("gemeente_id", "gemeente"),
    "bureau": ("bureau_id", "bureau"),
}

PRIMARY_KEYS = {
    "vote": ("bureau_id", "party_id", "candidate_nr"),
    "party": ("id",),
    "kieskring": ("id",),
    "gemeente": ("id",),
    "bureau": ("id",),
    "postcode": ("postcode",),
    "candidate": ("kieskring_id", "party_id", "candidate_nr"),
}

TABLE_NAMES = tuple(PRIMARY_KEYS)


def normalise(
    staged_df: DataFrame,
    overview_df: DataFrame | None,
    shapes_df: DataFrame | None,
    summary_df: DataFrame | None = None,
) -> Tables:
    """Return lazy DataFrames by table name; `postcode` and `candidate` only if their input is given.

    If `summary_df` (the result of `summary(staged_df)`) is given, only `vote` reads `staged_df`.
    """
    tables = {
        "vote": build_vote_table(staged_df),
        **build_dimensions(staged_df if summary_df is None else summary_df),
    }
    if shapes_df is not None:
        tables["postcode"] = build_postcode_table(shapes_df)
    if overview_df is not None:
        tables["candidate"] = candidate(overview_df, tables["party"])
    return tables


def summary(staged_df: DataFrame) -> DataFrame:
    """Aggregate staged rows across list positions; sufficient for dimensions and station totals."""
    group_columns = [
        column for pair in DIMENSION_SOURCE_COLUMNS.values() for column in pair
    ]
    return staged_df.groupBy(*group_columns).agg(
        count("*").alias("n_rows"), F.sum("votes").alias("votes")
    )


def build_dimensions(staged_df: DataFrame) -> Tables:
    """Build the four dimensions derived from vote counts, from staged rows or their summary."""
    return {name: build_dimension(staged_df, name) for name in DIMENSION_SOURCE_COLUMNS}


def build_vote_table(staged_df: DataFrame) -> DataFrame:
    """Select the keys and vote count of every staged row, including rows with zero votes."""
    return staged_df.select(
        "kieskring_id", "gemeente_id", "bureau_id", "party_id", "candidate_nr", "votes"
    )


def build_dimension(staged_df: DataFrame, name: str) -> DataFrame:
    """Build `party`, `kieskring`, `gemeente` or `bureau` with one row per distinct (id, name).

    Kieskring ids are parsed as integers, and station names are split into location and postcode.
    """
    dimension_df = (
        staged_df.select(*DIMENSION_SOURCE_COLUMNS[name]).distinct().toDF("id", "name")
    )
    if name == "kieskring":
        return dimension_df.withColumn("id", parse_integer("id"))
    if name == "bureau":
        address_columns = {
            "location": extract_station_location("name"),
            "postcode": extract_station_postcode("name"),
        }
        return dimension_df.withColumns(address_columns).drop("name")
    return dimension_df


def compute_shape_metrics(shapes_df: DataFrame) -> DataFrame:
    """Return the `fid`, postcode, population, area and centroid of each postcode feature."""
    return shapes_df.withColumn("surface", area_and_centroid("geom")).select(
        "fid",
        col("postcode6").alias("postcode"),
        nullif("aantal_inwoners", lit(SUPPRESSED_POPULATION)).alias("population"),
        col("surface.area").alias("area_m2"),
        col("surface.x").alias("x_centroid"),
        col("surface.y").alias("y_centroid"),
    )


def build_postcode_table(shapes_df: DataFrame) -> DataFrame:
    """Return one row per feature of the postcode layer, without its geometry."""
    return compute_shape_metrics(shapes_df).drop("fid")


def candidate(overview_df: DataFrame, party_df: DataFrame) -> DataFrame:
    """Build the table of candidates by kieskring, party and list position.

    Parties that do not appear in the vote counts get a null `party_id`.
    """
    positions_df = resolve_lists(deduplicate_entries(overview_df))
    return join_null_safe(
        positions_df, party_df.toDF("party_id", "party"), ["party"]
    ).select(
        "kieskring_id",
        "party_id",
        "candidate_nr",
        person_id().alias("candidate_id"),
        *NAME_PARTS,
        "gender",
        "language",
    )
