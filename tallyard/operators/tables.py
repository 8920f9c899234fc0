"""Helpers to create, union and repartition DataFrames."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_TASK = 1_000_000
_SPLITS_PER_TASK = 32
_TASKS_PER_CORE = 4


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size from driver-side rows, converting NaN to null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    rows = list(rows)
    columns = [
        pa.array([row[index] for row in rows], field.type, from_pandas=True)
        for index, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(columns, schema=arrow_schema), spark_schema
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def estimate_partition_count(rows: DataFrame) -> int:
    """Return a partition count that keeps the rows per task bounded as the table grows."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows.count() / ROWS_PER_TASK / cores))


def coalesce_scan(scan: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files into fewer partitions, without a shuffle.

    Spark estimates the cost of opening a file in megabytes, so a split of small files takes less
    time to process than its task takes to launch. Several tasks per core are retained.
    """
    min_partitions = _TASKS_PER_CORE * scan.sparkSession.sparkContext.defaultParallelism
    return scan.coalesce(
        max(min_partitions, scan.rdd.getNumPartitions() // _SPLITS_PER_TASK)
    )


def repartition_scan(scan: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan of expensive-to-parse files across all cores.

    XML and CSV compress so well that a single split can take minutes to parse. A scan with more
    splits than cores is returned unchanged, so large inputs are never shuffled here. A streaming
    DataFrame has no split count, so pass an equivalent batch scan as `sized_like`.

    Files are hash-partitioned by `path`, because round-robin partitioning makes Spark sort each
    split's text in memory.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    n_splits = (scan if sized_like is None else sized_like).rdd.getNumPartitions()
    return scan if n_splits > cores else scan.repartition(cores, "path")
