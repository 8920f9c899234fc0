"""Reader for semicolon-delimited candidate overviews that resolves columns by header name.

Spark's CSV source applies one header to a whole directory, but column order varies between these
files. Each file is therefore read as a single row of text, split into lines and cells with Spark's
regex functions, and mapped using its own header. No types are inferred.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from tallyard import schemas
from tallyard.functions.columns import with_pushdown_barrier
from tallyard.sources.folders import read_folder

# Required CSV headers, mapped to their output column names.
HEADER_TO_COLUMN = {
    "Kieskring": "kieskring_id",
    "Politieke Groepering": "party",
    "Nr.": "candidate_nr",
    "Roepnaam": "first_name",
    "Tussenvoegsel": "infix",
    "Achternaam": "last_name",
    "Geslacht": "gender",
    "Taal": "language",
}

# Cell values that are parsed as null.
NULL_VALUES = ("", "NA")

# A quote only opens a quoted cell at the start of the cell; elsewhere it is a literal character.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^;\r\n]*+"
_LINE_PATTERN = rf"(?:\A\uFEFF)?+(?=[^\r\n])({_CELL_PATTERN}(?:;{_CELL_PATTERN})*+)"


class MissingColumnsError(ValueError):
    """Raised when a mandatory overview file is missing a required header."""


def read_overview_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's `path` and `content`. Overviews are identified later by their headers."""
    return read_folder(spark, folder).select("path", "content")


def read_overview(spark: SparkSession, path: str) -> DataFrame:
    """Parse a single overview, raising `MissingColumnsError` if it lacks a required header."""
    files = spark.read.text(path, wholetext=True).select(
        lit(path).alias("path"), col("value").alias("content")
    )
    header_check = _with_header(files).select("missing").first()
    missing_headers = header_check.missing if header_check else list(HEADER_TO_COLUMN)
    if missing_headers:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_headers)}"
        )
    return parse_overview_files(files).drop("path")


def parse_overview_files(
    files: DataFrame, optional_headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each data line into a row of strings, skipping files that lack a required header.

    `optional_headers` maps additional headers to columns, which are null for files that lack them.
    """
    header_mapping = {**HEADER_TO_COLUMN, **(optional_headers or {})}
    column_indices = array(
        *[array_position("header", name).cast("int") - 1 for name in header_mapping]
    )
    lines = (
        _with_header(files)
        .select("path", when(size("missing") == 0, col("lines")), column_indices)
        .toDF("path", "lines", "places")
        .select("path", "places", posexplode("lines").alias("number", "line"))
        .filter(col("number") > 0)
        .select(
            "path",
            "places",
            with_pushdown_barrier(_split_cells(col("line"))).alias("cells"),
        )
    )
    return lines.select(
        "path",
        *[
            _null_if_missing(_unquote(get("cells", col("places")[index]))).alias(column)
            for index, column in enumerate(header_mapping.values())
        ],
    )


def find_incomplete_files(files: DataFrame) -> DataFrame:
    """Return the files skipped for lacking required headers, with their `missing_columns`."""
    return (
        _with_header(files)
        .filter(size("missing") > 0)
        .select("path", array_join("missing", ", ").alias("missing_columns"))
    )


def parse_overview_cells(raw_df: DataFrame) -> DataFrame:
    """Rename columns and normalize nulls in an overview already loaded as a table of raw cells."""
    column_pairs = zip(
        schemas.column_names(schemas.CANDIDATE_LISTS),
        HEADER_TO_COLUMN.values(),
        strict=True,
    )
    return raw_df.select(
        *[
            _null_if_missing(col(source)).alias(target)
            for source, target in column_pairs
        ]
    )


def _with_header(files: DataFrame) -> DataFrame:
    return (
        files.withColumn(
            "lines",
            with_pushdown_barrier(regexp_extract_all("content", lit(_LINE_PATTERN))),
        )
        .withColumn("header", coalesce(get("lines", 0), lit("")))
        .withColumn("header", transform(_split_cells(col("header")), _unquote))
        .withColumn("missing", array_except(lit(list(HEADER_TO_COLUMN)), "header"))
    )


def _split_cells(line: Column) -> Column:
    quote_aware_split = regexp_extract_all(
        concat(line, lit(";")), lit(f"({_CELL_PATTERN});")
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ";"))


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, r'(?s)\A"(.*)"', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def _null_if_missing(cell: Column) -> Column:
    return when(~cell.isin(*NULL_VALUES), cell)
