"""Publish the warehouse for external tools as Parquet directories and persistent catalog tables.

    <table>/                the current release
    _releases/<number>/     backups of the directories that this release replaced

A release is fully written before any published directory changes, then swapped in by renaming.
The previous directories are archived rather than deleted, to allow a rollback.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyard.jobs import run_concurrently
from tallyard.operators.tables import union_all
from tallyard.sources.filesystem import Folder
from tallyard.sources.store import TableStore
from tallyard.warehouse.catalog import MAIN_VIEW, TOTALS, read_current_tables
from tallyard.warehouse.main_view import MAIN_COLUMNS, build_station_lookup
from tallyard.warehouse.tables import TABLE_NAMES

# The station columns of `main`, pre-joined per station and party so that the view needs few joins.
STATION_TABLE = "station_party"
_RELEASE_HISTORY = "_releases"

_MAIN_VIEW_SQL = """
CREATE OR REPLACE VIEW {namespace}.{view} AS
SELECT {columns}
FROM (
    SELECT v.*, k.name AS kieskring, p.name AS party,
           s.* EXCEPT (bureau_id, party_id, gemeente_id),
           c.* EXCEPT (kieskring_id, party_id, candidate_nr)
    FROM {namespace}.vote v
    LEFT JOIN {namespace}.{stations} s
      ON v.bureau_id <=> s.bureau_id AND v.party_id <=> s.party_id AND v.gemeente_id = s.gemeente_id
    LEFT JOIN {namespace}.kieskring k ON k.id = try_cast(v.kieskring_id AS int)
    LEFT JOIN {namespace}.party p ON p.id = v.party_id
    LEFT JOIN {namespace}.candidate c
      ON c.kieskring_id = try_cast(v.kieskring_id AS int)
     AND c.party_id = v.party_id AND c.candidate_nr = v.candidate_nr
)
"""


def publish_release(store: TableStore, location: str, namespace: str) -> None:
    """Publish a snapshot of the warehouse to `location` and register it under `namespace`.

    Raises FileExistsError if `location` is not a release but has entries named like the tables.
    If the job stops while swapping directories, rerunning it completes the release.
    """
    spark, location = store.spark, location.rstrip("/")
    tables = read_current_tables(store)
    tables[STATION_TABLE] = build_station_lookup(tables, store.read(TOTALS))
    root = Folder(spark, location)
    if _RELEASE_HISTORY not in root.names() and (
        conflicting_names := sorted(tables.keys() & root.names())
    ):
        raise FileExistsError(
            f"{location} is not a release, but holds {', '.join(conflicting_names)}"
        )

    release_number = len(Folder(spark, f"{location}/{_RELEASE_HISTORY}").names()) + 1
    release_dir = f"{_RELEASE_HISTORY}/{release_number:08d}-{uuid.uuid4().hex[:8]}"
    run_concurrently(
        spark,
        lambda name: tables[name].write.parquet(f"{location}/{release_dir}/{name}"),
        tables,
    )
    for name in tables:
        if name in root.names():
            root.rename(name, f"{release_dir}/previous-{name}")
        root.rename(f"{release_dir}/{name}", name)

    # Dropping a namespace deletes its directory, so its location must not be the release root.
    quoted_namespace = _quote_namespace(namespace)
    namespace_location = _quote_literal(f"{root.uri}/_namespace")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted_namespace} LOCATION {namespace_location}"
    )
    for name, df in tables.items():
        table_location = _quote_literal(f"{root.uri}/{name}")
        table_ddl = f"({df.schema.toNullable().toDDL()}) USING parquet LOCATION {table_location}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted_namespace}.{name} {table_ddl}")
        spark.sql(
            f"ALTER TABLE {quoted_namespace}.{name} SET LOCATION {table_location}"
        )
    identifiers = {
        "namespace": quoted_namespace,
        "view": MAIN_VIEW,
        "stations": STATION_TABLE,
    }
    spark.sql(_MAIN_VIEW_SQL.format(columns=", ".join(MAIN_COLUMNS), **identifiers))


def summarise_release(spark: SparkSession, location: str, namespace: str) -> DataFrame:
    """Return each released table's columns, row count and vote total, by path and catalog name."""
    released_tables = {
        ("path", name): spark.read.parquet(f"{location}/{name}") for name in TABLE_NAMES
    }
    for name in (*TABLE_NAMES, MAIN_VIEW):
        released_tables["catalog", name] = spark.sql(
            f"SELECT * FROM {_quote_namespace(namespace)}.{name}"
        )
    return union_all(
        df.agg(
            lit(access_method).alias("access"),
            lit(name).alias("object_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("n_rows"),
            F.sum("votes" if "votes" in df.columns else lit(None))
            .cast("long")
            .alias("votes"),
        )
        for (access_method, name), df in released_tables.items()
    )


def _quote_namespace(namespace: str) -> str:
    return ".".join(
        "`" + part.replace("`", "``") + "`" for part in namespace.split(".")
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
