"""Read a folder of text files into a DataFrame with one row per file."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    timestamp_millis,
    url_decode,
)

from tallyard.operators.tables import (
    coalesce_scan,
    create_local_dataframe,
    repartition_scan,
)
from tallyard.sources.filesystem import Folder

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_folder(
    spark: SparkSession, folder: str, path_filter: Column | None = None
) -> DataFrame:
    """Read the relative `path`, `received_at` (modification time) and `content` of each file.

    Every file gets a row, including empty files and hidden files that Spark's sources skip.
    Files not matching `path_filter`, a predicate on `path`, are not opened and have empty content.
    """
    path_filter = lit(True) if path_filter is None else path_filter
    scan_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    is_visible = ~col("path").rlike("(^|/)[._]")
    loaded_df = coalesce_scan(
        decode_text_files(scan_df, folder).filter(path_filter & is_visible)
    )
    skipped_df = (
        list_input_paths(scan_df, folder)
        .filter(is_visible)
        .join(loaded_df, "path", "left_anti")
    )
    files_df = repartition_scan(loaded_df).unionByName(
        skipped_df, allowMissingColumns=True
    )
    if (hidden_df := read_hidden_files(spark, folder, path_filter)) is not None:
        files_df = files_df.unionByName(hidden_df)
    return files_df.fillna({"content": ""})


def list_input_paths(scan_df: DataFrame, folder: str) -> DataFrame:
    """List each input file's `path` relative to `folder`. The listing stays in the JVM."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    return uris_df.select(_relative_path(spark, folder, "value").alias("path"))


def decode_text_files(scan_df: DataFrame, folder: str) -> DataFrame:
    """Decode a batch or streaming `binaryFile` scan of `folder` into rows of UTF-8 text."""
    return scan_df.select(
        _relative_path(scan_df.sparkSession, folder, "_metadata.file_path").alias(
            "path"
        ),
        col("modificationTime").alias("received_at"),
        col("content").cast("string").alias("content"),
    )


def is_top_level_file(suffix: str) -> Column:
    """Return whether `path` ends with `suffix` (case-sensitive) and is not in a subfolder."""
    return col("path").endswith(suffix) & ~col("path").contains("/")


def read_hidden_files(
    spark: SparkSession, folder: str, path_filter: Column
) -> DataFrame | None:
    """Read the files that Spark skips, in the `read_folder` schema. Return None if none exist."""
    if not (hidden_files := list(Folder(spark, folder).hidden_files())):
        return None
    open_file = Folder(spark, folder).opener()

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, mtime_ms, should_read in zip(*batch.to_pydict().values()):
                with open_file(path) if should_read else pa.BufferReader(b"") as file:
                    content = file.read()
                yield pa.record_batch(
                    {"path": [path], "millis": [mtime_ms], "content": [content]}
                )

    paths_df = create_local_dataframe(
        spark, hidden_files, "path string, millis long"
    ).withColumn("wanted", path_filter)
    return paths_df.mapInArrow(
        read_contents, "path string, millis long, content binary"
    ).select(
        "path",
        timestamp_millis("millis").alias("received_at"),
        col("content").cast("string"),
    )


def _relative_path(spark: SparkSession, folder: str, uri_col: str) -> Column:
    # A plus sign is literal in a URI path, but url_decode would convert it to a space.
    decoded_uri = url_decode(replace(uri_col, lit("+"), lit("%2B")))
    root_pattern = re.escape(Folder(spark, folder).absolute_path.rstrip("/"))
    return regexp_replace(decoded_uri, rf"\A[^/]*(//[^/]*)?{root_pattern}(/|\z)", "")
