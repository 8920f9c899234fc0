"""Test the warehouse's main view and the parsing of station labels and integers."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyard.definitions import load_sql_definition
from tallyard.functions.text import (
    parse_integer,
    extract_station_location,
    extract_station_postcode,
)
from tallyard.operators.tables import create_local_dataframe
from tallyard.plans.reports import write_reports
from tallyard.reports import queries as reports
from tallyard.warehouse import queries
from tallyard.warehouse.main_view import MAIN_COLUMNS
from tests.support import plain_readers as plain
from tests.support.documents import (
    count_document_xml,
    party_list_xml,
    station,
    write_files,
)
from tests.support.rows import collect_rows


def test_describe_and_peek_match_main_view_definition(spark, data_dir, database):
    reference_table = database.sql(load_sql_definition("main_view")).to_arrow_table()
    arrow_to_spark_types = {
        "string": "string",
        "int32": "int",
        "int64": "bigint",
        "double": "double",
    }
    expected_columns = [
        (ordinal, field.name, arrow_to_spark_types[str(field.type)], True)
        for ordinal, field in enumerate(reference_table.schema, 1)
    ]
    assert reference_table.schema.names == list(MAIN_COLUMNS)
    assert collect_rows(queries.describe_main_view(spark, data_dir)) == expected_columns

    exact_match_columns = MAIN_COLUMNS[:19]
    preview_rows = collect_rows(
        queries.peek_main_view(spark, data_dir).select(*exact_match_columns)
    )
    assert len(preview_rows) == 6
    assert set(preview_rows) <= set(
        collect_rows(reference_table.select(exact_match_columns))
    )


def test_extracts_location_and_postcode_from_station_label(spark):
    expected_by_label = {
        "Stembureau Hal (zaal 2) (postcode: 1004 AY)": ("Hal (zaal 2)", "1004AY"),
        "Stembureau A (postcode: 1001 ac) B (postcode: 1002 AA)": (
            "A (postcode: 1001 ac) B",
            "1001ac",
        ),
        "Stembureau  Kerk  (postcode: 1004AY)": (" Kerk ", None),
        "Kerk (postcode: 1004 AY)": (None, "1004AY"),
        "Stembureau (postcode: 1004 AY)": (None, "1004AY"),
        "Stembureau Hal\nzaal (postcode: 1004 AY)": (None, "1004AY"),
        "Stembureau Mobiel": (None, None),
        None: (None, None),
    }
    df = create_local_dataframe(
        spark, [(label,) for label in expected_by_label], "label string"
    )
    result_df = df.select(
        extract_station_location("label"), extract_station_postcode("label")
    )
    assert collect_rows(result_df) == list(expected_by_label.values())


def test_parse_integer_accepts_only_32_bit_integers(spark):
    texts = ["07", " -3\n", "+5", "1.5", "1.", "7b", "1e3", "", "-", None]
    texts += ["2147483647", "2147483648"]
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    assert collect_rows(df.select(parse_integer("text"))) == [
        (plain.parse_int(text),) for text in texts
    ]
