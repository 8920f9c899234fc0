"""Model input: the rows of `main`, with a flag for endorsed candidates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, when

from tallyard.functions.binomial import log_choose, saturated_log_likelihood
from tallyard.functions.names import NAME_PARTS, full_name
from tallyard.functions.numeric import sum_or_zero
from tallyard.operators.joins import with_membership_flag, join_null_safe
from tallyard.scratch import materialize
from tallyard.warehouse.main_view import CANDIDATE_KEY, Lookups
from tallyard.warehouse.tables import Tables

# The model's predictor columns.
PREDICTORS = ("party", "candidate_nr", "endorsed")

# The columns of `main` needed for fitting.
MODEL_COLUMNS = ("party", "bureau_votes", "gender", *NAME_PARTS)

# The columns of the exported frame, in order.
FRAME_COLUMNS = (
    "gemeente_id",
    "bureau_id",
    "party_id",
    "party",
    "candidate_nr",
    "votes",
    "bureau_votes",
    "candidate_id",
    "endorsed",
    "gender",
    *NAME_PARTS,
)


def flag_endorsed(df: DataFrame, endorsed_names: DataFrame) -> DataFrame:
    """Add `full_name` and an `endorsed` flag for exact `full_name` matches in `endorsed_names`."""
    named_df = df.withColumn("full_name", when(isnotnull("first_name"), full_name()))
    return with_membership_flag(
        named_df, "full_name", endorsed_names.select("full_name").distinct(), "endorsed"
    )


def is_valid_outcome() -> Column:
    """Check that a row is a valid binomial outcome: `votes` successes in `bureau_votes` trials."""
    return (col("bureau_votes") > 0) & col("votes").between(0, col("bureau_votes"))


@dataclass(frozen=True)
class ModelFrame:
    """Model input, split into `counts` and a `label` function that enriches them by `slot` key.

    The split lets a job aggregate the large counts table first and enrich the small result.
    `ModelFrame(df)` wraps rows that are already enriched. The model uses only rows with a valid
    outcome and a non-null party and position.
    """

    counts: DataFrame
    slot: Sequence[str] = PREDICTORS
    label: Callable[[DataFrame], DataFrame] = lambda df: df

    @classmethod
    def of(
        cls,
        tables: Tables,
        endorsed_names: DataFrame,
        columns: Sequence[str] = MODEL_COLUMNS,
    ) -> Self:
        """Build the frame from the warehouse tables, with the given columns of `main`."""
        lookups = Lookups.of(tables, columns).stored()
        counts = lookups.by_place(tables["vote"])
        return cls(
            counts,
            CANDIDATE_KEY,
            lambda df: flag_endorsed(lookups.by_slot(df), endorsed_names),
        )

    def rows(self) -> DataFrame:
        """Return the enriched, unaggregated rows."""
        return self.label(self.counts)

    def cells(self, likelihood: bool = False, **extra_keys: Column) -> DataFrame:
        """Aggregate rows by slot and `extra_keys`, then enrich and materialize the result.

        This is the only scan of the vote rows that a fit needs. Rows with equal predictors share
        one probability, so their sums give exactly the same estimates and standard errors as the
        raw rows. The number of slots scales with ballot size, not with the number of stations.

        `frame_rows` and `frame_votes` cover all rows; `n_rows`, `votes` and `trials` cover only
        those that the model uses. With `likelihood`, two more sums retain the row-level terms
        needed for deviance and AIC.
        """
        outcome = col("bureau_votes"), col("votes")
        measures = {"n_rows": lit(1), "trials": outcome[0], "votes": outcome[1]}
        if likelihood:
            measures.update(
                saturated=saturated_log_likelihood(*outcome), ways=log_choose(*outcome)
            )
        sums = self.counts.withColumns(extra_keys).groupBy(*extra_keys, *self.slot)
        sums = sums.agg(
            count("*").alias("frame_rows"),
            sum_or_zero("votes").alias("frame_votes"),
            *[
                sum_or_zero(value, where=is_valid_outcome()).alias(name)
                for name, value in measures.items()
            ],
        )
        has_predictors = isnotnull("party") & isnotnull("candidate_nr")
        masked_measures = {
            name: when(has_predictors, col(name)).otherwise(0) for name in measures
        }
        return materialize(self.label(sums).withColumns(masked_measures), "cells")

    def rows_with(self, cells: DataFrame, *columns: str) -> DataFrame:
        """Join `columns` onto the raw rows from this frame's `cells`, built without extra keys.

        Slot-level values are thus computed once per slot. Rows with no matching cell are dropped.
        """
        extra_cols = [column for column in columns if column not in self.slot]
        return join_null_safe(
            self.counts, cells.select(*self.slot, *extra_cols), self.slot, "inner"
        )
