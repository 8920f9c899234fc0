"""Highest averages (D'Hondt) seat apportionment, for any number of areas at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    row_number,
    sequence,
    when,
)

from tallyard.functions.numeric import floor_divide, null_to_zero


def allocate_highest_averages(
    totals: DataFrame, area_cols: Sequence[str], party_col: str, n_seats: int
) -> DataFrame:
    """Add `seats` to a table with one positive `votes` value per area and party.

    Only parties with at least one full quota (area votes / `n_seats`) are eligible. The result is
    equivalent to assigning seats one at a time to the highest votes / (seats won + 1), breaking
    ties by the lowest `party_col`, but needs no iteration. A party always gets its proportional
    share rounded down, and never more than its share of (`n_seats` + number of parties). Only the
    few quotients between these bounds are ranked.
    """
    area_window = Window.partitionBy(*area_cols)
    votes = col("votes")
    eligible_votes = col("_taking_part")
    eligible_total = F.sum(eligible_votes).over(area_window)
    n_parties = count(eligible_votes).over(area_window)
    bounds_df = (
        totals.withColumn(
            "_taking_part",
            when(votes * n_seats >= F.sum(votes).over(area_window), votes),
        )
        .withColumns(
            {
                "_least": floor_divide(eligible_votes * n_seats, eligible_total),
                "_most": floor_divide(
                    eligible_votes * (n_seats + n_parties), eligible_total
                ),
            }
        )
        .withColumn("_left", n_seats - F.sum("_least").over(area_window))
    )
    min_seats = col("_least")
    max_seats = col("_most")
    divisors_df = bounds_df.withColumn(
        "_seat",
        explode_outer(when(max_seats > min_seats, sequence(min_seats + 1, max_seats))),
    )

    # Divisors are at most 2 * `n_seats`, so unequal quotients differ by at least 1 after scaling.
    quotient = floor_divide(
        votes.cast("decimal(19,0)") * (2 * n_seats) ** 2, col("_seat")
    )
    rank = row_number().over(area_window.orderBy(quotient.desc_nulls_last(), party_col))
    return (
        divisors_df.withColumn(
            "_won", col("_seat").isNotNull() & (rank <= col("_left"))
        )
        .groupBy(*totals.columns)
        .agg(
            (null_to_zero(F.max(min_seats)) + count_if("_won"))
            .cast("int")
            .alias("seats")
        )
    )
