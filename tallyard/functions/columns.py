"""Helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing Column inputs through unchanged."""
    return col(column) if isinstance(column, str) else column


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap `expr` in a generator to block predicate pushdown. Use as a top-level select column.

    Spark pushes a filter down by inlining the column's expression into it, even below an
    aggregation. That re-evaluates expensive expressions, and on more rows. A generator prevents
    this without changing the value.
    """
    return explode(array(expr))
