"""Helpers for order-insensitive result comparison with floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | Iterable[Sequence]


def collect_rows(result: Rows) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def read_input_rows(data_dir: str, table_name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def assert_same_tables(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match. Columnar comparison is much faster for large results."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = (
        table.combine_chunks().sort_by(sort_keys) for table in (actual, expected)
    )
    for name in exact_columns:
        assert actual[name].equals(expected[name]), f"column {name} differs"
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name], expected[name], tolerance, tolerance / 1000
        )


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def nulls_last_key(row: Sequence) -> tuple:
    """Return a sort key that orders rows ascending with nulls last."""
    return tuple((value is None, value) for value in row)


def _sort_key(row: tuple) -> tuple:
    exact_values = [None if isinstance(value, float) else value for value in row]
    return repr(exact_values), [
        round(value, 5) for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
