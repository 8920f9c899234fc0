"""Skew-resistant row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyard.operators.joins import join_null_safe
from tallyard.scratch import materialize


def with_row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, within each group in the given order.

    A `row_number` window would send a whole group to one task. Instead, a range sort splits the
    groups across partitions, and the window runs only over the per-partition row counts.
    """
    sorted_df = materialize(
        df.orderBy(*partition_by, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "ordered",
    )
    keys = [*partition_by, "_slice"]
    partition_stats = sorted_df.groupBy(*keys).agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*partition_by).orderBy("_slice")
    )
    offsets = partition_stats.select(
        *keys, (cumulative_count - col("last")).alias("_shift")
    )
    row_number = col("_serial") + col("_shift")
    return join_null_safe(sorted_df, offsets, keys).select(
        *df.columns, row_number.alias(output_col)
    )
