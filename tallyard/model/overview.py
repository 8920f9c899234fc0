"""Descriptive summaries of the model's cells, computed before fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    least,
    log,
    posexplode,
    sort_array,
    sqrt,
    when,
)

from tallyard.functions.numeric import null_to_zero, sum_or_zero
from tallyard.model.fitting import aggregate_cells
from tallyard.model.frame import PREDICTORS


def summarise_name_matches(cells: DataFrame, names: DataFrame) -> DataFrame:
    """Count matches per endorsed name. No matching party suggests a typo, several a shared name."""
    matches = (
        cells.filter("endorsed")
        .groupBy("full_name")
        .agg(
            F.sum("frame_rows").alias("n_rows"),
            count_distinct("party_id").alias("n_parties"),
            count_distinct("party_id", "candidate_nr").alias("n_positions"),
            F.sum("frame_votes").alias("votes"),
        )
    )
    n_parties = col("n_parties")
    status = (
        when(n_parties == 1, "unique")
        .when(n_parties > 1, "ambiguous")
        .otherwise("unmatched")
    )
    counts = [null_to_zero(column).alias(column) for column in matches.columns[1:]]
    all_names = names.select("full_name").distinct().join(matches, "full_name", "left")
    return all_names.select("full_name", status.alias("status"), *counts)


def compute_crude_odds_ratio(cells: DataFrame) -> DataFrame:
    """Return the unadjusted odds ratio of a vote for endorsed versus other candidates."""
    groups = {"endorsed": col("endorsed"), "other": ~col("endorsed")}
    sums = [
        sum_or_zero(measure, where=condition).alias(f"{group}_{measure}")
        for group, condition in groups.items()
        for measure in ("votes", "trials")
    ]
    a = col("endorsed_votes")
    c = col("other_votes")
    b = col("endorsed_trials") - a
    d = col("other_trials") - c
    is_defined = least(a, b, c, d) > 0
    return (
        cells.agg(*sums)
        .withColumn("odds_ratio", when(is_defined, (a / b) / (c / d)))
        .withColumn("effect", log("odds_ratio"))
        .withColumn("std_error", when(is_defined, sqrt(1 / a + 1 / b + 1 / c + 1 / d)))
    )


def build_design_table(cells: DataFrame) -> DataFrame:
    """Return the observed share per combination of predictors. Party level 0 is the baseline."""
    aggregated = aggregate_cells(cells, *PREDICTORS)
    party_levels = aggregated.agg(
        sort_array(collect_set("party")).alias("parties")
    ).select(posexplode("parties").alias("party_level", "party"))
    return (
        aggregated.join(party_levels, "party")
        .select(*PREDICTORS, "party_level", "n_rows", "votes", "trials")
        .withColumn("share", col("votes") / col("trials"))
    )
