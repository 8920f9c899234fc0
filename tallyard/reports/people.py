"""Candidate-level election results."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    isnotnull,
    rank,
    row_number,
    try_divide,
    when,
)

from tallyard.functions.names import NAME_PARTS, normalize_unicode
from tallyard.functions.numeric import share_of_group, sum_or_zero
from tallyard.functions.text import parse_integer
from tallyard.reports.parties import TOTAL_SEATS, allocate_seats_by_area

SLOT_KEYS = ["kieskring_id", "party_id", "candidate_nr"]
N_TOP_PREFERENCES = 3
PREFERENCE_THRESHOLD = Fraction(1, 4)


def sum_votes_by_slot(vote: DataFrame) -> DataFrame:
    """Sum votes by ballot slot (region, party and list position).

    Candidates are joined after this aggregation, never to individual vote rows.
    """
    return (
        vote.withColumn("kieskring_id", parse_integer("kieskring_id"))
        .groupBy(*SLOT_KEYS)
        .agg(sum_or_zero("votes").alias("votes"))
    )


def sum_votes_by_person(vote: DataFrame, candidate: DataFrame) -> DataFrame:
    """Sum each person's votes across regions and positions, and rank them within their party."""
    rank_window = Window.partitionBy("party_id").orderBy(desc("votes"))
    return (
        sum_votes_by_slot(vote)
        .join(candidate, SLOT_KEYS)
        .groupBy("party_id", *NAME_PARTS, "candidate_id")
        .agg(
            F.sum("votes").alias("votes"),
            count_distinct("kieskring_id").cast("int").alias("n_regions"),
            F.min("candidate_nr").alias("best_position"),
            F.max("candidate_nr").alias("worst_position"),
        )
        .withColumn("party_rank", rank().over(rank_window))
    )


def select_elected_candidates(
    vote: DataFrame,
    candidate: DataFrame,
    seats: int = TOTAL_SEATS,
    threshold: Fraction = PREFERENCE_THRESHOLD,
) -> DataFrame:
    """Return the candidates elected to each party's national seats.

    Candidates with more than `threshold` of the electoral quota (votes per seat) rank first, by
    votes; the rest follow by list position. `by_preference` flags those who would not have been
    elected on list order alone. If a party has more seats than candidates, the rest stay vacant.

    Within a party, names that differ only in surrounding spaces or Unicode normalization form are
    treated as one person, whose votes are summed and who takes at most one seat.
    """
    normalized_names = [normalize_unicode(part).alias(part) for part in NAME_PARTS]
    person_totals = (
        sum_votes_by_slot(vote)
        .join(candidate.select(*SLOT_KEYS, *normalized_names).distinct(), SLOT_KEYS)
        .groupBy("party_id", *NAME_PARTS)
        .agg(
            F.sum("votes").alias("votes"), F.min("candidate_nr").alias("best_position")
        )
    )
    total_votes = F.sum("votes").over(Window.partitionBy("level")).alias("all_votes")
    national_allocation = allocate_seats_by_area(vote, seats).filter("level = 'nation'")
    party_seats = national_allocation.select("party_id", "seats", total_votes)
    votes = col("votes")
    party_window = Window.partitionBy("party_id")
    exceeds_threshold = (
        votes * seats * threshold.denominator > col("all_votes") * threshold.numerator
    )
    list_order = ["best_position", votes.desc(), *map(asc_nulls_last, NAME_PARTS)]
    seat_order = [when(exceeds_threshold, votes).desc_nulls_last(), *list_order]
    return (
        person_totals.join(party_seats, "party_id")
        .withColumn("seat_nr", row_number().over(party_window.orderBy(*seat_order)))
        .withColumn("list_nr", row_number().over(party_window.orderBy(*list_order)))
        .filter("seat_nr <= seats")
        .withColumn("by_preference", col("list_nr") > col("seats"))
        .select(
            "party_id",
            "seat_nr",
            *NAME_PARTS,
            "best_position",
            "votes",
            "by_preference"
        )
    )


def compute_gender_shares(vote: DataFrame, candidate: DataFrame) -> DataFrame:
    """Break down each party's regional votes by candidate gender.

    `preference_votes` excludes votes for the list leader.
    """
    return (
        sum_votes_by_slot(vote)
        .dropna(subset=["kieskring_id", "party_id"])
        .join(candidate, SLOT_KEYS, "left")
        .groupBy("kieskring_id", "party_id", "gender")
        .agg(
            F.sum("votes").alias("votes"),
            sum_or_zero("votes", where=col("candidate_nr") > 1).alias(
                "preference_votes"
            ),
        )
        .withColumn("share", share_of_group("votes", "kieskring_id", "party_id"))
    )


def get_top_preferences(vote: DataFrame, top_n: int = N_TOP_PREFERENCES) -> DataFrame:
    """Return the `top_n` list positions by votes in each municipality, excluding list leaders.

    `lift` is the ratio of local share to national share; a high value indicates a local favourite.
    """
    position_keys = ["party_id", "candidate_nr"]
    vote_sum = sum_or_zero("votes").alias("votes")
    total_votes = vote.agg(vote_sum).scalar()
    national_shares = (
        vote.groupBy(*position_keys)
        .agg(vote_sum)
        .select(
            *position_keys, try_divide("votes", total_votes).alias("national_share")
        )
    )
    municipality_window = Window.partitionBy("gemeente_id")
    share_cols = ["local_share", "national_share"]
    return (
        vote.groupBy("gemeente_id", *position_keys)
        .agg(vote_sum)
        .withColumn("local_share", share_of_group("votes", "gemeente_id"))
        .filter(isnotnull("party_id") & (col("candidate_nr") > 1) & (col("votes") > 0))
        .withColumn(
            "place",
            row_number().over(
                municipality_window.orderBy(desc("votes"), *position_keys)
            ),
        )
        .filter(col("place") <= top_n)
        .join(national_shares, position_keys)
        .select("gemeente_id", "place", *position_keys, "votes", *share_cols)
        .withColumn("lift", try_divide(*share_cols))
    )
