"""Shared fixtures for the Spark session and test datasets.

TEST_DATA_DIR points to the datasets, and TEST_DATA_SETS overrides the two defaults. The `damaged`
dataset is generated here by injecting duplicates and nulls into the smallest dataset.
"""

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyard.session import build_session

DATA_SETS = os.environ.get("TEST_DATA_SETS", "sf0.01,damaged").split(",")

# Maps each input table to its non-nullable columns.
INPUT_TABLES = {
    "count_files": {"path", "received_at", "content"},
    "staged_votes": {"gemeente_id"},
    "candidate_lists": set(),
    "candidate_files": {"path", "content"},
    "postcode_shapes": {"fid"},
    "endorsed_names": {"full_name"},
}
TABLES_ALLOWING_DUPLICATES = ("staged_votes", "candidate_lists", "endorsed_names")


def get_data_set_path(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=DATA_SETS)
def data_dir(request, tmp_path_factory) -> str:
    if request.param != "damaged":
        return str(get_data_set_path(request.param))
    output_dir = tmp_path_factory.mktemp("damaged")
    rng = np.random.default_rng(7)
    for name, non_nullable_columns in INPUT_TABLES.items():
        table = pq.read_table(get_data_set_path("sf0.001") / f"{name}.parquet")
        if name in TABLES_ALLOWING_DUPLICATES:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.05)]
            )
        columns = {
            column: (
                pc.if_else(rng.random(len(table)) < 0.004, None, table[column])
                if column not in non_nullable_columns
                else table[column]
            )
            for column in table.column_names
        }
        pq.write_table(
            pa.table(columns), output_dir / f"{name}.parquet", row_group_size=2000
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def database(data_dir):
    """Yield a DuckDB connection with input table views. Spilling is off so exploding joins fail fast."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection
