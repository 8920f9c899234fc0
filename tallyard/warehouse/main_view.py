"""The denormalised view `main`: each vote row joined to its station totals and all dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from tallyard.functions.text import parse_integer
from tallyard.jobs import run_concurrently
from tallyard.operators.joins import broadcast_if_small, join_null_safe
from tallyard.operators.folding import collapse_rows, expand_rows
from tallyard.operators.tables import (
    ROWS_PER_TASK,
    create_local_dataframe,
    estimate_partition_count,
)
from tallyard.scratch import materialize
from tallyard.warehouse.tables import Tables

# The columns of the view, in order.
MAIN_COLUMNS = (
    "kieskring_id",
    "kieskring",
    "gemeente_id",
    "gemeente",
    "bureau_id",
    "location",
    "postcode",
    "party_id",
    "party",
    "candidate_nr",
    "candidate_id",
    "first_name",
    "infix",
    "last_name",
    "gender",
    "language",
    "votes",
    "party_votes",
    "bureau_votes",
    "x_centroid",
    "y_centroid",
    "population",
    "area_m2",
)

# Join key for a candidate's ballot position. `region` is kieskring_id parsed as an integer.
CANDIDATE_KEY = ["region", "party_id", "candidate_nr"]

# Number of salt buckets per municipality, to reduce skew when joining its stations.
MUNICIPALITY_SALT_BUCKETS = 32

_JOIN_KEYS = ("bureau_id", "gemeente_id", *CANDIDATE_KEY)
_STATION_PARTY_KEY = ["bureau_id", "party_id"]

# Expected sample size per ROWS_PER_TASK rows when checking for skewed keys.
_SAMPLES_PER_TASK = 100


def compute_station_totals(counts_df: DataFrame) -> DataFrame:
    """Compute `party_votes` and `bureau_votes` per station, party and municipality.

    `counts_df` holds raw or pre-aggregated vote rows. A station id shared by several
    municipalities, such as the null id, is totalled across all of them.
    """
    keys_df = counts_df.select(*_STATION_PARTY_KEY, "gemeente_id").distinct()
    return join_null_safe(
        keys_df,
        _aggregate_totals(counts_df, _STATION_PARTY_KEY),
        _STATION_PARTY_KEY,
        "inner",
    )


def build_station_lookup(tables: Tables, totals_df: DataFrame) -> DataFrame:
    """Enrich the station totals with the municipality name and station location."""
    salted_df = totals_df.withColumn(
        "salt", pmod(F.hash("bureau_id"), lit(MUNICIPALITY_SALT_BUCKETS))
    )
    salts = explode(sequence(lit(0), lit(MUNICIPALITY_SALT_BUCKETS - 1)))
    gemeente_df = (
        tables["gemeente"].toDF("gemeente_id", "gemeente").withColumn("salt", salts)
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it must not broadcast.
    enriched_df = _join_locations(salted_df, tables).join(
        gemeente_df.hint("merge"), ["gemeente_id", "salt"], "left"
    )
    return enriched_df.drop("salt")


def main_view(tables: Tables, totals_df: DataFrame | None = None) -> DataFrame:
    """Left-join the seven tables. Unmatched lookups yield nulls; multiple matches repeat the row.

    With stored station totals, the vote rows are scanned once and filters on station, party or
    municipality are pushed down to both sides. Vote rows are shuffled at most once, by station and
    never by municipality. Every vote row must have a non-null `gemeente_id`.
    """
    joined_df = _join_station_lookup(tables["vote"], tables, totals_df)
    return _join_candidate_lookups(joined_df, *_get_candidate_lookups(tables)).select(
        *MAIN_COLUMNS
    )


def build_main_view_for_sort(
    tables: Tables, totals_df: DataFrame | None = None
) -> DataFrame:
    """Build `main`, partitioned for a sort whose leading keys are station and party, nulls last.

    Each party's list at a station is collapsed into one row for the station join and range
    partitioning. Names are joined afterwards, so the sort does not shuffle wide rows. A list too
    large for one task must be split by position, so skewed input falls back to the regular view,
    where the sort does that itself.
    """
    votes_df = tables["vote"]
    if _has_skewed_key(votes_df):
        return main_view(tables, totals_df)
    collapsed_df = _join_station_lookup(
        collapse_rows(votes_df, ["candidate_nr", "votes"]), tables, totals_df
    )
    sort_keys = [asc_nulls_last(key) for key in _STATION_PARTY_KEY]
    collapsed_df = collapsed_df.repartitionByRange(
        estimate_partition_count(votes_df), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    lookups = [
        broadcast_if_small(materialize(df, "names"))
        for df in _get_candidate_lookups(tables)
    ]
    return _join_candidate_lookups(expand_rows(collapsed_df), *lookups).select(
        *MAIN_COLUMNS
    )


def preview_main_view(tables: Tables, totals_df: DataFrame, n_rows: int) -> DataFrame:
    """Return `n_rows` arbitrary rows of `main`, looking up only the stations they reference."""
    votes_df = tables["vote"]
    sample_rows = votes_df.take(n_rows)

    def filter_to_sample(df: DataFrame, column: str, sample_key: str) -> DataFrame:
        conditions = [
            col(column).eqNullSafe(value)
            for value in {row[sample_key] for row in sample_rows}
        ]
        return df.filter(reduce(or_, conditions, lit(False)))

    sample_tables = {
        "vote": create_local_dataframe(
            votes_df.sparkSession, sample_rows, votes_df.schema.toDDL()
        ),
        "bureau": filter_to_sample(tables["bureau"], "id", "bureau_id"),
        "gemeente": filter_to_sample(tables["gemeente"], "id", "gemeente_id"),
    }
    return main_view(
        {**tables, **sample_tables},
        filter_to_sample(totals_df, "bureau_id", "bureau_id"),
    ).limit(n_rows)


@dataclass(frozen=True)
class Lookups:
    """The lookup tables of `main`, joined in two steps so that a job can aggregate in between.

    Station totals are aggregated and joined back instead of computed with a window over the vote
    rows. A window would send all rows of one station id, such as the null id, to a single task,
    whereas Spark splits skewed join keys automatically. All station attributes are added in that
    same join, so the vote rows are shuffled for it only once, while they are still narrow. There
    are no broadcast hints: Spark chooses the join strategy by size.
    """

    station: DataFrame
    gemeente: DataFrame
    kieskring: DataFrame
    party: DataFrame
    candidate: DataFrame

    @classmethod
    def of(cls, tables: Tables, columns: Sequence[str] = MAIN_COLUMNS) -> "Lookups":
        """Build the lookups that produce the rows of `main` with the vote columns and `columns`."""
        keys = _STATION_PARTY_KEY if "party_votes" in columns else ["bureau_id"]
        lookups = (
            _join_locations(_aggregate_totals(tables["vote"], keys), tables),
            tables["gemeente"].toDF("gemeente_id", "gemeente"),
            *_get_candidate_lookups(tables),
        )
        return cls(*[_prune_lookup_columns(df, columns) for df in lookups])

    def stored(self) -> "Lookups":
        """Materialise the lookups ahead of a job that scans all vote rows.

        Spark then knows their actual sizes at planning time, and does not shuffle the vote rows
        as long as the lookups are small enough to broadcast.
        """
        spark, lookups = self.station.sparkSession, vars(self)
        return Lookups(
            **run_concurrently(
                spark, lambda name: materialize(lookups[name], name), lookups
            )
        )

    def by_place(self, votes_df: DataFrame) -> DataFrame:
        """Enrich vote rows with `region` and their station and municipality attributes."""
        join_keys = [key for key in _JOIN_KEYS if key in self.station.columns]
        return (
            join_null_safe(votes_df, self.station, join_keys)
            .join(self.gemeente, "gemeente_id", "left")
            .withColumn("region", parse_integer("kieskring_id"))
        )

    def by_slot(self, df: DataFrame) -> DataFrame:
        """Add region, party and candidate names to rows that have the CANDIDATE_KEY columns."""
        return _join_candidate_lookups(df, self.kieskring, self.party, self.candidate)


def _aggregate_totals(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals_df = counts_df.groupBy(*keys).agg(F.sum("votes").alias("party_votes"))
    station_total = F.sum("party_votes").over(Window.partitionBy("bureau_id"))
    return totals_df.withColumn("bureau_votes", station_total)


def _has_skewed_key(votes_df: DataFrame) -> bool:
    """Estimate by sampling whether any station-party key, such as nulls, exceeds ROWS_PER_TASK."""
    sample_df = votes_df.select(*_STATION_PARTY_KEY).sample(
        _SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0
    )
    key_counts_df = sample_df.groupBy(*_STATION_PARTY_KEY).count()
    return not key_counts_df.filter(col("count") > _SAMPLES_PER_TASK).isEmpty()


def _join_station_lookup(
    df: DataFrame, tables: Tables, totals_df: DataFrame | None
) -> DataFrame:
    stations_df = build_station_lookup(
        tables,
        compute_station_totals(tables["vote"]) if totals_df is None else totals_df,
    )
    stations_df = stations_df.withColumnsRenamed(
        {column: f"own_{column}" for column in df.columns}
    )
    station_party_condition = (
        "bureau_id <=> own_bureau_id AND party_id <=> own_party_id"
    )
    df = df.join(
        stations_df,
        expr(f"{station_party_condition} AND gemeente_id = own_gemeente_id"),
        "left",
    )
    return df.withColumn("region", parse_integer("kieskring_id"))


def _join_locations(stations_df: DataFrame, tables: Tables) -> DataFrame:
    locations_df = tables["bureau"].join(tables["postcode"], "postcode", "left")
    return stations_df.join(
        locations_df.withColumnRenamed("id", "bureau_id"), "bureau_id", "left"
    )


def _get_candidate_lookups(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables["kieskring"].toDF("region", "kieskring"),
        tables["party"].toDF("party_id", "party"),
        tables["candidate"].withColumnRenamed("kieskring_id", "region"),
    )


def _join_candidate_lookups(
    df: DataFrame, kieskring_df: DataFrame, party_df: DataFrame, candidate_df: DataFrame
) -> DataFrame:
    return (
        df.join(kieskring_df, "region", "left")
        .join(party_df, "party_id", "left")
        .join(candidate_df, CANDIDATE_KEY, "left")
    )


def _prune_lookup_columns(lookup_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    join_keys = [key for key in _JOIN_KEYS if key in lookup_df.columns]
    if value_columns := [
        column
        for column in lookup_df.columns
        if column in columns and column not in join_keys
    ]:
        return lookup_df.select(*join_keys, *value_columns)
    # A lookup that adds no columns only affects join cardinality, so keep just its duplicate keys.
    duplicate_keys_df = lookup_df.groupBy(*join_keys).count().filter("count > 1")
    return duplicate_keys_df.withColumn(
        "count", explode(sequence(lit(1), "count"))
    ).select(*join_keys)
