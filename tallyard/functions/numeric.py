"""Null-safe sums and shares for vote counts."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from tallyard.functions.columns import as_column


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning zero if there are no values."""
    if where is not None:
        value = when(where, as_column(value))
    return null_to_zero(F.sum(value))


def share_of_group(value: str, *keys: str) -> Column:
    """Return each row's share of its group total, or null if the total is zero.

    Each window partition is processed by a single task, so use this on pre-aggregated data with
    few rows per group.
    """
    return try_divide(value, F.sum(value).over(Window.partitionBy(*keys)))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division of non-negative numbers; `/` would cast to double."""
    return call_function("div", dividend, lit(divisor))
