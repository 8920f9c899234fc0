"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark)}/tallyard-{app_id}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame, label: str, rows_per_group: int | None = None
) -> DataFrame:
    """Write `df` to a scratch Parquet table and return a DataFrame that reads it back.

    Besides truncating the lineage, this lets downstream plans prune columns and choose join
    strategies from the actual size. Use `rows_per_group` to keep Parquet row groups, and therefore
    read batches, small when rows are large. The table is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    writer = df.write
    if rows_per_group is not None:
        writer = writer.option("parquet.block.row.count.limit", rows_per_group)
    writer.parquet(path)
    Folder(spark, path).remove_on_exit()
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyard-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")
