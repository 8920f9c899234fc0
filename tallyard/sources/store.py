"""Parquet tables with atomic multi-table commits.

Plain overwrites and appends leave partial output when a job fails, and a retried append duplicates
rows. Each write therefore goes to a new folder, `<table>/load=<id>`, and becomes visible only once
a manifest in `_commits` lists it. Data is never modified or deleted: readers keep a consistent
snapshot, and a failed job leaves only unreferenced folders.
"""

import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from tallyard.jobs import run_concurrently
from tallyard.operators.joins import join_null_safe
from tallyard.sources.filesystem import Folder

COMMITS_DIR = "_commits"

# Upserted tables are compacted once they exceed this number of loads.
MAX_LOADS = 16


class TableStore:
    """A snapshot of the tables at a location, taken when opened and advanced by its own commits.

    Each location supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._commits = Folder(spark, f"{self.location}/{COMMITS_DIR}")
        manifests = [name for name in self._commits.names() if name.endswith(".json")]
        self._state = {"version": 0, "tables": {}, "notes": {}}
        if manifests:
            self._state = json.loads(self._commits.read_text(manifests[-1]))

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    @property
    def names(self) -> list[str]:
        """The names of the committed tables."""
        return list(self._state["tables"])

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata committed with the tables, such as a job's progress."""
        return self._state["notes"]

    def loads(self, name: str) -> list[str]:
        """Return the ids of the loads (writes) that make up a table. Ids sort in commit order."""
        return list(self._state["tables"][name]["loads"]) if name in self else []

    def folders(self, name: str) -> list[str]:
        """Return the plain Parquet folders that make up a table, for use by external tools."""
        return [self._folder(name, load_id) for load_id in self.loads(name)]

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded and failed writes, except any possibly in progress."""
        in_progress_prefix = f"load={self._state['version'] + 1:08d}"
        return [
            f"{self.location}/{name}/{folder}"
            for name in self.names
            for folder in Folder(self.spark, f"{self.location}/{name}").names()
            if "load=" < folder < in_progress_prefix
            and folder.removeprefix("load=") not in self.loads(name)
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table using its committed schema."""
        return self.read_loads(name, self.loads(name)).drop("load")

    def read_loads(self, name: str, load_ids: list[str]) -> DataFrame:
        """Read the given loads of a table, with each row's load id in the `load` column."""
        if name not in self:
            raise FileNotFoundError(
                f"no table {name} has been committed at {self.location}"
            )
        schema = StructType.fromJson(self._state["tables"][name]["schema"]).add(
            "load", "string"
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.location}/{name}"
        )
        return reader.parquet(
            *[self._folder(name, load_id) for load_id in load_ids]
        ).select(*schema.names)

    def read_latest(
        self, name: str, *keys: str, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row for each key, which gives appends upsert semantics.

        If `among` is given, only the keys present in that DataFrame are returned.
        """
        load_ids = self.loads(name)
        df = self.read_loads(name, load_ids)
        data_cols = df.columns[:-1]
        if among is not None:
            df = join_null_safe(df, among.select(*keys), keys, "left_semi")
        if len(load_ids) == 1:
            return df.select(*data_cols)
        latest_row = max_by(struct(*data_cols), "load").alias("latest")
        return df.groupBy(*keys).agg(latest_row).select("latest.*")

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        """Write the given tables concurrently, then commit them atomically along with `notes`."""
        replace, append, partition_by = replace or {}, append or {}, partition_by or {}
        version = self._state["version"] + 1
        load_id = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        tables_to_write = {**replace, **append}

        def write_table(name: str) -> None:
            folder = self._folder(name, load_id)
            tables_to_write[name].write.parquet(
                folder, partitionBy=partition_by.get(name)
            )

        run_concurrently(self.spark, write_table, tables_to_write)

        table_metadata = dict(self._state["tables"])
        for name, df in tables_to_write.items():
            retained_load_ids = self.loads(name) if name in append else []
            table_metadata[name] = {
                "schema": df.schema.jsonValue(),
                "loads": [*retained_load_ids, load_id],
            }
        state = {
            "version": version,
            "tables": table_metadata,
            "notes": {**self.notes, **(notes or {})},
        }
        self._commits.publish_text(
            f"{version:08d}.json", json.dumps(state), f"{load_id}.draft"
        )
        self._state = state

    def compact(self, name: str, *keys: str) -> None:
        """Rewrite a table without stale rows once it exceeds `MAX_LOADS`, so `read_latest` stays fast."""
        if len(self.loads(name)) > MAX_LOADS:
            self.commit(replace={name: self.read_latest(name, *keys)})

    def _folder(self, name: str, load_id: str) -> str:
        return f"{self.location}/{name}/load={load_id}"
