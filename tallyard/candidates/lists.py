"""Resolve national and regional candidate lists into the candidates on each region's ballot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, when

from tallyard.functions.text import parse_integer

# The number of electoral regions, and the region value that marks a list as national.
N_REGIONS = 20
ALL_REGIONS = "alle"


def deduplicate_entries(overview_df: DataFrame) -> DataFrame:
    """Deduplicate candidate overview rows and parse the list position as an integer."""
    return overview_df.distinct().withColumn(
        "candidate_nr", parse_integer("candidate_nr")
    )


def resolve_lists(
    entries_df: DataFrame, election: Sequence[str] = (), n_regions: int = N_REGIONS
) -> DataFrame:
    """Return one row per region, party, position and matching entry, with its `list_kind`.

    A national entry applies to every region and takes precedence over regional entries for the same
    position. Entries without a first name or a position are dropped. Only filled positions are
    generated, never the cross join of all regions, parties and positions. `election` names the
    columns that partition the entries by election.
    """
    region_ids = list(range(1, n_regions + 1))
    is_national = col("kieskring_id") == ALL_REGIONS
    position_window = Window.partitionBy(*election, "party", "candidate_nr")
    entry_regions = when(is_national, lit(region_ids)).otherwise(
        array(parse_integer("kieskring_id"))
    )
    return (
        entries_df.filter(isnotnull("first_name") & (col("candidate_nr") >= 1))
        .filter(col("kieskring_id").isin(ALL_REGIONS, *map(str, region_ids)))
        .withColumn("has_national", F.max(is_national).over(position_window))
        .filter(is_national | ~col("has_national"))
        .withColumn("list_kind", when(is_national, "national").otherwise("regional"))
        .withColumn("kieskring_id", explode(entry_regions))
        .drop("has_national")
    )
