"""Test table commits, concurrent jobs and the storage of intermediate results."""

from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tallyard.jobs import run_concurrently
from tallyard.operators.tables import create_local_dataframe
from tallyard.scratch import materialize, new_scratch_path
from tallyard.sources.store import TableStore
from tests.support.rows import assert_same_rows


def make_key_value_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, value int")


def test_tables_are_replaced_appended_and_upserted(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(
        replace={
            "a": make_key_value_df(spark, ("01", 1)),
            "b": make_key_value_df(spark, ("01", 1), (None, 1)),
        }
    )
    old_snapshot = TableStore(spark, str(tmp_path))
    store.commit(
        {"a": make_key_value_df(spark)},
        append={"b": make_key_value_df(spark, (None, 2))},
        notes={"step": 2},
    )

    reopened = TableStore(spark.newSession(), f"file://{tmp_path}/")
    assert reopened.notes == {"step": 2}
    assert_same_rows(reopened.read("a"), [])
    assert_same_rows(reopened.read("b"), [("01", 1), (None, 1), (None, 2)])
    assert_same_rows(reopened.read_latest("b", "key"), [("01", 1), (None, 2)])
    assert_same_rows(spark.read.parquet(*reopened.folders("b")), reopened.read("b"))
    assert_same_rows(old_snapshot.read("a"), [("01", 1)])
    assert reopened.unused_folders() == [
        f"file://{path}" for path in old_snapshot.folders("a")
    ]
    assert old_snapshot.unused_folders() == []


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(replace={"a": make_key_value_df(spark, ("old", 1))})
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("int").alias("value")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            replace={"a": make_key_value_df(spark, ("new", 2)), "b": failing_df}
        )

    reopened = TableStore(spark, str(tmp_path))
    assert_same_rows(reopened.read("a"), [("old", 1)])
    with pytest.raises(FileNotFoundError, match="no table b"):
        reopened.read("b")


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    stale_writer = TableStore(spark, str(tmp_path))
    writer.commit(append={"a": make_key_value_df(spark, ("first", 1))})
    with pytest.raises(FileExistsError):
        stale_writer.commit(append={"a": make_key_value_df(spark, ("second", 2))})
    assert_same_rows(TableStore(spark, str(tmp_path)).read("a"), [("first", 1)])


def test_concurrent_jobs_inherit_isolated_local_properties(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def job(name: str) -> tuple[str, str]:
        sc.setLocalProperty("own", name)
        barrier.wait(timeout=30)
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    assert run_concurrently(spark, job, "ab") == {"a": ("yes", "a"), "b": ("yes", "b")}


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = materialize(make_key_value_df(spark, ("01", 1)), "pairs")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert_same_rows(materialized_df, [("01", 1)])


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    fake_sc = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=fake_sc, conf={}), "anything")
