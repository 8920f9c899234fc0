"""Helpers for join patterns that have no built-in Spark shorthand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct

MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ROW = 24


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough. Triggers a scan."""
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_ROW
    n_bytes = lookup_df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(lookup_df) if n_bytes <= MAX_BROADCAST_BYTES else lookup_df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the key columns of `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, like a window function but for groups of any size.

    `rows` is read twice. Spark only splits a skewed join key if both sides come directly from a
    shuffle. A plain join would reuse the aggregate's partitioning; the null-safe join does not.
    """
    aggregated = rows.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_null_safe(rows, aggregated, keys, "inner")


def with_membership_flag(
    rows: DataFrame, column: str, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a non-null `flag_col` indicating whether `column` occurs in single-column `lookup_df`.

    `lookup_df` must not contain duplicates.
    """
    joined = rows.join(lookup_df.toDF("_member"), col(column) == col("_member"), "left")
    return joined.withColumn(flag_col, col("_member").isNotNull()).drop("_member")
