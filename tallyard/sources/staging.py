"""Staging area for the vote rows of all deliveries to date, with one shard per municipality.

    shards/load=<id>/gemeente_id=<id>/   the vote rows of one municipality
    ledger/                              the source file of each shard
    replaced/                            municipalities whose earlier shards are superseded
    log/                                 the ingestion status of each delivered file

The four tables are committed atomically, so a partial shard is never read or treated as staged.

Partitioning by municipality is easy to inspect, but most shards are a few kilobytes, and millions
of small files are slow to write, list and open. A *packed* staging area skips the partitioning and
stores each shard as consecutive rows in its load's large files. It otherwise behaves the same.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyard import schemas
from tallyard.operators.joins import broadcast_if_small
from tallyard.operators.tables import coalesce_scan, create_local_dataframe, union_all
from tallyard.scratch import materialize
from tallyard.session import override_conf
from tallyard.sources.store import TableStore

LEDGER_SCHEMA = "gemeente_id string, path string, received_at timestamp"
LOG_SCHEMA = (
    "path string, gemeente_id string, status string, n_rows bigint, reason string"
)

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def drop_superseded_rows(df: DataFrame, replaced: DataFrame) -> DataFrame:
    """Drop rows whose `gemeente_id` appears in `replaced` with a later `load`."""
    is_superseded = expr("gemeente_id = replaced_id AND load < replaced_by")
    replaced = broadcast_if_small(replaced.toDF("replaced_id", "replaced_by"))
    return df.join(replaced, is_superseded, "left_anti")


class StagingArea:
    """The staging area at a given location. It is empty until the first commit.

    The first commit fixes the `packed` setting.
    """

    def __init__(self, spark: SparkSession, location: str, packed: bool = False):
        self.spark = spark
        self.location = location
        self._store = TableStore(spark, location)
        self.packed = self.notes.get("packed", packed)

    @property
    def notes(self) -> Mapping[str, Any]:
        """The merged metadata of all commits so far."""
        return self._store.notes

    @property
    def position(self) -> str:
        """The latest load id, which can be passed to `votes` as a bookmark for incremental reads."""
        return max(self._store.loads("ledger"), default="")

    def adopt(self, table_path: str) -> None:
        """Initialise from an existing Parquet table of staged rows, without copying it."""
        if self.position:
            raise ValueError(f"{self.location} already holds staged municipalities")
        ledger_df = (
            self._read_table(table_path)
            .select("gemeente_id")
            .distinct()
            .unionByName(self.ledger(), allowMissingColumns=True)
        )
        notes = {"adopted": table_path, "packed": self.packed}
        self._store.commit(append={"ledger": ledger_df}, notes=notes)

    def votes(self, after: str = "", reused: bool = False) -> DataFrame:
        """Return the current vote rows, optionally only those staged since the bookmark `after`.

        Set `reused` if the result is scanned repeatedly, to compact small shards into scratch files.
        """
        return self._rows(after, self.position, pack=reused and not self.packed)

    def replaced(self, after: str) -> DataFrame:
        """Return the `gemeente_id` of each shard replaced since the bookmark `after`."""
        if not (load_ids := self._loads("replaced", after, self.position)):
            return create_local_dataframe(self.spark, [], "gemeente_id string")
        return self._store.read_loads("replaced", load_ids).drop("load")

    def withdrawn(self, after: str) -> DataFrame:
        """Return the vote rows that were current at the bookmark `after` but are now superseded."""
        return self._rows("", after).join(
            self.replaced(after), "gemeente_id", "left_semi"
        )

    def ledger(self) -> DataFrame:
        """Return one row per staged municipality, with its source file (null for adopted rows)."""
        if "replaced" in self._store:
            return self._store.read_latest("ledger", "gemeente_id")
        return self._read_or_empty("ledger", LEDGER_SCHEMA)

    def log(self) -> DataFrame:
        """Return the status of each file in each run, with the reason for any rejection."""
        return self._read_or_empty("log", LOG_SCHEMA)

    def commit(
        self,
        votes: DataFrame,
        sources: DataFrame,
        log: DataFrame,
        replaced: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Stage `votes` and record their source files, one per municipality, from `sources`.

        `replaced` lists the `gemeente_id` of municipalities that were already staged.
        """
        tables = {
            "shards": votes.select(*schemas.column_names(schemas.STAGED_VOTES)),
            "ledger": sources.select(*schemas.column_names(LEDGER_SCHEMA)),
            "log": log.select(*schemas.column_names(LOG_SCHEMA)),
        }
        if replaced is not None:
            tables["replaced"] = replaced.select("gemeente_id")
        self._store.commit(
            append=tables,
            notes={**(notes or {}), "packed": self.packed},
            partition_by={} if self.packed else {"shards": "gemeente_id"},
        )
        self._store.compact("ledger", "gemeente_id")

    def _rows(self, after: str, until: str, pack: bool = False) -> DataFrame:
        """Return the rows staged between two bookmarks that were still current as of `until`."""
        dfs = []
        if "adopted" in self.notes and until and not after:
            dfs.append(
                self._read_table(self.notes["adopted"]).withColumn("load", lit(""))
            )
        if load_ids := self._loads("shards", after, until):
            shards_df = self._read_shards(load_ids)
            dfs.append(materialize(shards_df, "shards") if pack else shards_df)
        if not dfs:
            return create_local_dataframe(self.spark, [], schemas.STAGED_VOTES)

        votes_df = union_all(dfs)
        if load_ids := self._loads("replaced", after, until):
            votes_df = drop_superseded_rows(
                votes_df, self._store.read_loads("replaced", load_ids)
            )
        return votes_df.drop("load")

    def _loads(self, table_name: str, after: str, until: str) -> list[str]:
        return [
            load_id
            for load_id in self._store.loads(table_name)
            if after < load_id <= until
        ]

    def _read_shards(self, load_ids: list[str]) -> DataFrame:
        if self.packed:
            return self._store.read_loads("shards", load_ids)
        # Cap the listing parallelism, or Spark would launch one task per municipality partition.
        with override_conf(
            self.spark,
            _LISTING_PARALLELISM_KEY,
            self.spark.sparkContext.defaultParallelism,
        ):
            return coalesce_scan(self._store.read_loads("shards", load_ids))

    def _read_table(self, table_path: str) -> DataFrame:
        return self.spark.read.schema(schemas.STAGED_VOTES).parquet(table_path)

    def _read_or_empty(self, table_name: str, schema: str) -> DataFrame:
        if table_name in self._store:
            return self._store.read(table_name)
        return create_local_dataframe(self.spark, [], schema)
