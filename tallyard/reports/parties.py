"""Party results at station, municipal, regional and national level.

Votes are always pre-aggregated by area and party, so each window partition holds one row per
party regardless of the size of the area.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    grouping,
    isnotnull,
    row_number,
    try_divide,
    when,
)

from tallyard.functions.numeric import null_to_zero, share_of_group, sum_or_zero
from tallyard.functions.text import parse_integer
from tallyard.operators.apportionment import allocate_highest_averages

TOTAL_SEATS = 150


def compute_station_shares(vote: DataFrame) -> DataFrame:
    """Compute each party's votes, share and rank per station. Ties get the same rank."""
    station_window = Window.partitionBy("bureau_id")
    rank = F.rank().over(station_window.orderBy(desc_nulls_last("party_votes")))
    return (
        vote.groupBy("bureau_id", "party_id")
        .agg(F.sum("votes").alias("party_votes"))
        .withColumn("bureau_votes", F.sum("party_votes").over(station_window))
        .withColumn("share", try_divide("party_votes", "bureau_votes"))
        .withColumn("party_rank", when(isnotnull("party_votes"), rank))
    )


def rollup_party_votes(vote: DataFrame) -> DataFrame:
    """Roll up party votes and shares to gemeente, kieskring and nation level in one table."""
    area_keys = ["kieskring_id", "gemeente_id"]
    level = (
        when(grouping("kieskring_id") == 1, "nation")
        .when(grouping("gemeente_id") == 1, "kieskring")
        .otherwise("gemeente")
    )
    grouping_sets = [
        [*area_keys[:depth], "party_id"] for depth in range(len(area_keys) + 1)
    ]
    return (
        _sum_votes(vote, *area_keys, "party_id")
        .withColumn("kieskring_id", parse_integer("kieskring_id"))
        .groupingSets(grouping_sets, *area_keys, "party_id")
        .agg(level.alias("level"), F.sum("votes").alias("votes"))
        .select("level", *area_keys, "party_id", "votes")
        .withColumn("share", share_of_group("votes", "level", *area_keys))
    )


def find_municipal_winners(vote: DataFrame) -> DataFrame:
    """Return each municipality's winner, runner-up, margin and effective number of parties."""
    votes, place = col("votes"), col("place")
    rank_window = Window.partitionBy("gemeente_id").orderBy(votes.desc(), "party_id")
    return (
        _sum_municipal_votes(vote)
        .filter(votes > 0)
        .withColumn("place", row_number().over(rank_window))
        .groupBy("gemeente_id")
        .agg(
            F.sum(votes).alias("votes"),
            F.max(when(place == 1, col("party_id"))).alias("winner_id"),
            F.max(when(place == 2, col("party_id"))).alias("runner_up_id"),
            (F.max(votes) / F.sum(votes)).alias("winner_share"),
            (F.max(votes) - null_to_zero(F.max(when(place == 2, votes)))).alias(
                "margin"
            ),
            (F.sum(votes) ** 2 / F.sum(votes**2)).alias("effective_parties"),
        )
    )


def allocate_seats_by_area(vote: DataFrame, seats: int = TOTAL_SEATS) -> DataFrame:
    """Allocate seats to parties nationally, and per municipality as if it were the whole electorate."""
    level = when(grouping("gemeente_id") == 1, "nation").otherwise("gemeente")
    totals = (
        _sum_municipal_votes(vote)
        .groupingSets(
            [["gemeente_id", "party_id"], ["party_id"]], "gemeente_id", "party_id"
        )
        .agg(level.alias("level"), F.sum("votes").alias("votes"))
        .select("level", "gemeente_id", "party_id", "votes")
        .filter(col("votes") > 0)
    )
    return allocate_highest_averages(
        totals, ["level", "gemeente_id"], "party_id", seats
    )


def _sum_municipal_votes(vote: DataFrame) -> DataFrame:
    return _sum_votes(vote.filter(isnotnull("party_id")), "gemeente_id", "party_id")


def _sum_votes(vote: DataFrame, *keys: str) -> DataFrame:
    return vote.groupBy(*keys).agg(sum_or_zero("votes").alias("votes"))
