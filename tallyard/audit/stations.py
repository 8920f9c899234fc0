"""Polling station checks: completeness, duplicate results, outliers and audit sampling."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    sha2,
    shiftright,
    substring,
    try_divide,
    when,
    xxhash64,
)

from tallyard.functions.numeric import floor_divide, null_to_zero, sum_or_zero
from tallyard.functions.text import parse_integer
from tallyard.operators.joins import with_group_aggregates
from tallyard.scratch import materialize

OUTLIER_MIN_VOTES = 100
OUTLIER_SHARE_THRESHOLD = Fraction(1, 10)

SAMPLE_ONE_IN = 20
SAMPLE_SEED = "audit"
# A municipality's stations are ranked in 16^3 buckets, keyed by the hex prefix of their hash.
_BUCKET_DIGITS = 3


def compute_ballot_completeness(
    vote_df: DataFrame, candidate_df: DataFrame
) -> DataFrame:
    """Compare the list positions each station reports with its region's candidate lists."""
    position_keys = ["region", "party_id", "candidate_nr"]
    positions_df = candidate_df.withColumnRenamed("kieskring_id", "region").select(
        *position_keys
    )
    listed_df = materialize(positions_df.dropna().distinct(), "listed")

    has_position = isnotnull("party_id") & isnotnull("candidate_nr")
    is_unlisted = has_position & isnull("is_listed")
    word_index, bit_mask = _position_bit()
    station_keys = ["kieskring_id", "bureau_id"]
    reported_df = (
        vote_df.filter(isnotnull("bureau_id"))
        .withColumn("region", parse_integer("kieskring_id"))
        .join(listed_df.withColumn("is_listed", lit(True)), position_keys, "left")
        .groupBy(*station_keys, "party_id", word_index)
        .agg(
            bit_or(when(has_position, bit_mask)).alias("reported"),
            bit_or(when(is_unlisted, bit_mask)).alias("unlisted"),
            sum_or_zero("votes", where=is_unlisted).alias("unlisted_votes"),
        )
        .groupBy(*station_keys)
        .agg(
            sum_or_zero(bit_count("reported")).alias("n_reported"),
            sum_or_zero(bit_count("unlisted")).alias("n_unlisted"),
            F.sum("unlisted_votes").alias("unlisted_votes"),
        )
    )
    n_listed = null_to_zero("count")
    return reported_df.join(
        listed_df.groupBy("region").count(),
        parse_integer("kieskring_id") == col("region"),
        "left",
    ).select(
        *station_keys,
        "n_reported",
        n_listed.alias("n_listed"),
        (n_listed - col("n_reported") + col("n_unlisted")).alias("n_missing"),
        "n_unlisted",
        "unlisted_votes",
    )


def find_duplicate_results(vote_df: DataFrame) -> DataFrame:
    """Return stations with a positive vote total whose set of counts matches another station's.

    Stations are grouped by a fingerprint: the XOR of 192-bit hashes of their distinct counts. This
    avoids pairwise comparisons and collecting a station's counts into one row, so large groups of
    duplicates add no extra cost.
    """
    word_index, bit_mask = _position_bit()
    count_keys = ["party_id", "votes", "word"]
    # xxhash64 skips nulls, so replace them with a sentinel outside the 32-bit integer range.
    hash_inputs = [
        coalesce(col(column).cast("bigint"), lit(1 << 32)) for column in count_keys
    ]
    hashes = {
        f"hash_{seed}": xxhash64(lit(seed), *hash_inputs, "bits") for seed in range(3)
    }
    fingerprints_df = materialize(
        vote_df.filter(isnotnull("bureau_id"))
        .withColumn("word", word_index)
        .groupBy("bureau_id", *count_keys)
        .agg(F.sum("votes").alias("total"), bit_or(bit_mask).alias("bits"))
        .groupBy("bureau_id")
        .agg(
            F.sum("total").alias("total"),
            *[bit_xor(value).alias(name) for name, value in hashes.items()],
        )
        .filter(col("total") > 0),
        "fingerprints",
    )
    group_aggs = {"first_bureau_id": F.min("bureau_id"), "group_size": count("*")}
    grouped_df = with_group_aggregates(fingerprints_df, list(hashes), **group_aggs)
    return grouped_df.filter("group_size > 1").select("bureau_id", *group_aggs)


def find_outliers(
    vote_df: DataFrame,
    min_votes: int = OUTLIER_MIN_VOTES,
    threshold: Fraction = OUTLIER_SHARE_THRESHOLD,
) -> DataFrame:
    """Return station party shares more than `threshold` away from the rest of the municipality.

    The station and the rest of its municipality must each have at least `min_votes` votes. Shares
    are compared as exact fractions.
    """
    valid_df = vote_df.filter(isnotnull("bureau_id") & isnotnull("party_id"))
    stations_df = _aggregate_party_and_total_votes(
        valid_df, ["gemeente_id", "bureau_id"], "party_votes", "station_votes"
    )
    municipalities_df = _aggregate_party_and_total_votes(
        valid_df, ["gemeente_id"], "local_party_votes", "local_votes"
    )

    party_votes = col("party_votes")
    station_votes = col("station_votes")
    rest_party_votes = col("local_party_votes") - party_votes
    rest_votes = col("local_votes") - station_votes
    scaled_diff = F.abs(
        _multiply_wide(party_votes, rest_votes)
        - _multiply_wide(rest_party_votes, station_votes)
    )
    return (
        stations_df.join(municipalities_df, ["gemeente_id", "party_id"])
        .filter((station_votes >= min_votes) & (rest_votes >= min_votes))
        .filter(
            scaled_diff * threshold.denominator
            > _multiply_wide(station_votes, rest_votes) * threshold.numerator
        )
        .withColumn("share", try_divide(party_votes, station_votes))
        .withColumn("rest_share", try_divide(rest_party_votes, rest_votes))
        .select(
            "gemeente_id",
            "bureau_id",
            "party_id",
            party_votes,
            station_votes,
            "share",
            "rest_share",
        )
    )


def draw_audit_sample(
    vote_df: DataFrame, one_in: int = SAMPLE_ONE_IN, seed: str = SAMPLE_SEED
) -> DataFrame:
    """Sample one in `one_in` stations per municipality, and at least one, for a manual audit.

    The stations with the lowest SHA-256 hash of `seed:bureau_id` (the `ticket` column) are
    selected, so anyone can reproduce the sample. Hashes are uniform, so bucketing by prefix avoids
    skew even in the largest municipality. A station's rank is its rank within its bucket plus the
    number of stations in the preceding buckets.
    """
    stations_df = (
        vote_df.filter(isnotnull("bureau_id"))
        .groupBy("gemeente_id", "bureau_id")
        .agg(sum_or_zero("votes").alias("votes"))
        .withColumn("ticket", sha2(concat(lit(f"{seed}:"), "bureau_id"), 256))
        .withColumn("bucket", substring("ticket", 1, _BUCKET_DIGITS))
    )
    stations_df = materialize(stations_df, "tickets")
    bucket_keys = ["gemeente_id", "bucket"]
    municipality_window = Window.partitionBy("gemeente_id")
    sample_size = floor_divide(col("n_stations") + one_in - 1, one_in)
    buckets_df = (
        stations_df.groupBy(*bucket_keys)
        .count()
        .withColumn(
            "before",
            F.sum("count").over(municipality_window.orderBy("bucket")) - col("count"),
        )
        .withColumn("n_stations", F.sum("count").over(municipality_window))
        .filter(col("before") < sample_size)
    )
    rank = col("before") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("ticket")
    )
    return (
        stations_df.join(buckets_df, bucket_keys)
        .withColumn("draw_nr", rank.cast("int"))
        .filter(col("draw_nr") <= sample_size)
        .select("gemeente_id", "bureau_id", "ticket", "draw_nr", "n_stations", "votes")
    )


def _position_bit() -> tuple[Column, Column]:
    """Encode a list position as a bitmap word index and a bit mask within that word.

    This lets sets of positions be partially aggregated before the shuffle, 64 per row.
    """
    return shiftright("candidate_nr", 6), expr("shiftleft(1L, candidate_nr & 63)")


def _aggregate_party_and_total_votes(
    df: DataFrame, area_keys: list[str], party_votes_col: str, total_col: str
) -> DataFrame:
    totals_df = df.groupBy(*area_keys, "party_id").agg(
        sum_or_zero("votes").alias(party_votes_col)
    )
    return totals_df.withColumn(
        total_col, F.sum(party_votes_col).over(Window.partitionBy(*area_keys))
    )


def _multiply_wide(left: Column, right: Column) -> Column:
    """Multiply two integer columns as decimals to avoid 64-bit overflow."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
