"""Counterfactual vote counts for a list position if its candidate were endorsed.

The position's observed share is shifted by an odds ratio; it is not a model prediction.
The interval reflects binomial variation only and excludes the uncertainty in the odds ratio.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, try_divide, when

from tallyard.functions.binomial import binomial_quantiles, shift_odds
from tallyard.functions.numeric import sum_or_zero

# Column name and cumulative probability of each interval bound.
INTERVAL_QUANTILES = {"votes_low": 0.025, "votes_high": 0.975}


def with_vote_interval(totals: DataFrame, odds_ratio: float) -> DataFrame:
    """Add the shifted share `p_new` and its vote interval, from `votes_now` and `total_votes`."""
    bounds = binomial_quantiles(col("total_votes"), col("p_new"), INTERVAL_QUANTILES)
    shifted_share = shift_odds(try_divide("votes_now", "total_votes"), odds_ratio)
    return totals.withColumn("p_new", shifted_share).select("*", inline(array(bounds)))


def simulate_position(
    cells: DataFrame, party: str, position: int, odds_ratio: float
) -> DataFrame:
    """Return the national vote interval for one party's list position."""
    is_target = (col("party") == party) & (col("candidate_nr") == position)
    totals = cells.agg(
        sum_or_zero("frame_votes", where=is_target).alias("votes_now"),
        sum_or_zero("frame_votes").alias("total_votes"),
    )
    return with_vote_interval(totals, odds_ratio)


def simulate_all_positions(cells: DataFrame, odds_ratio: float) -> DataFrame:
    """Return the national vote interval for every party and position, shifted independently."""
    totals = (
        cells.dropna(subset=["party", "candidate_nr"])
        .groupBy("party", "candidate_nr")
        .agg(F.sum("frame_votes").alias("votes_now"))
        .withColumn("total_votes", cells.agg(F.sum("frame_votes")).scalar())
    )
    # Repartition for parallelism: there are few rows, but each is expensive at national totals.
    n_partitions = cells.sparkSession.sparkContext.defaultParallelism
    return with_vote_interval(totals.repartition(n_partitions), odds_ratio)


def simulate_by_municipality(
    votes_df: DataFrame, position: int, odds_ratio: float
) -> DataFrame:
    """Return the vote interval per municipality for every party that lists `position` there."""
    is_target = col("candidate_nr") == position
    totals = (
        votes_df.withColumn("party_id", when(is_target, col("party_id")))
        .groupBy("gemeente_id", "party_id")
        .agg(sum_or_zero("votes").alias("votes_now"))
        .withColumn(
            "total_votes", F.sum("votes_now").over(Window.partitionBy("gemeente_id"))
        )
        .filter(isnotnull("party_id"))
    )
    return with_vote_interval(totals, odds_ratio)
