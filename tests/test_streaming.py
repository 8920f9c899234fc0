"""Test that streaming output is independent of input order, batching and restarts."""

import os
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyard import schemas
from tallyard.cli import main
from tallyard.ingest.recounts import upsert_counts
from tallyard.ingest.summaries import summarize_shards
from tallyard.operators.tables import create_local_dataframe
from tallyard.sources.staging import StagingArea
from tallyard.sources.store import TableStore
from tallyard.streaming import (
    count_ingest,
    party_totals,
    progress,
    queries,
    station_totals,
)
from tallyard.streaming.sources import stream_delivery_files, stream_parquet
from tests.support import plain_readers as plain
from tests.support.documents import (
    minutes_after_close,
    delivery,
    simple_count_xml,
    write_files,
)
from tests.support.election import CITY_XML
from tests.support.rows import assert_same_rows, collect_rows

# Synthetic files in processing order. Each batch maps a path to (arrival minute, content).
BATCHES = [
    {
        "b.eml.xml": (70, simple_count_xml("01", 1, 2)),
        "recount.eml.xml": (60, simple_count_xml("09", 4)),
    },
    {
        "early.eml.xml": (5, simple_count_xml("01", 8)),
        "cut.eml.xml": (59, simple_count_xml("02", 9)[:-9]),
    },
    {
        "a.eml.xml": (70, simple_count_xml("01", 16, party_id=2)),
        "old/c.eml.xml": (0, simple_count_xml("3", 1)),
    },
]
STAGED_ROWS = [
    ("09", None, None, None, "09::SB1", None, 7, None, 1, 100),
    ("08", None, None, None, "08::SB1", None, None, None, 1, None),
]


def write_backdated_file(directory: Path, index: int, table: pa.Table) -> None:
    """Write a Parquet file with a modification time 30 days before that of the previous file."""
    directory.mkdir(exist_ok=True)
    pq.write_table(table, directory / f"{index}.parquet")
    os.utime(directory / f"{index}.parquet", (0, 1.7e9 - index * 30 * 86400))


def make_file_batches(spark) -> list[pa.Table]:
    return [
        delivery(
            spark,
            {path: content for path, (_, content) in batch.items()},
            {path: minute for path, (minute, _) in batch.items()},
        ).toArrow()
        for batch in BATCHES
    ]


@pytest.fixture(autouse=True)
def compact_early(monkeypatch):
    monkeypatch.setattr("tallyard.sources.store.MAX_LOADS", 2)


@pytest.fixture(params=["restarts", "one run backwards"])
def run_stream(request, spark, tmp_path, monkeypatch):
    """Return a function that runs a streaming job over the given batches.

    In "restarts" mode, the job also fails once immediately after committing a batch.
    """
    original_commit = TableStore.commit

    def commit_then_fail(store, *args, **kwargs):
        original_commit(store, *args, **kwargs)
        if kwargs.get("notes", {}).get("batch") == 1:
            raise OSError("the power is out")

    def run(start_query, batches: list[pa.Table], schema: str) -> None:
        def process_available_files() -> None:
            stream_df = stream_parquet(
                spark, str(tmp_path / "in"), schema, files_per_batch=1
            )
            start_query(stream_df).awaitTermination()

        if request.param == "one run backwards":
            for index, batch in enumerate(batches):
                write_backdated_file(tmp_path / "in", index, batch)
            return process_available_files()
        monkeypatch.setattr(TableStore, "commit", commit_then_fail)
        for index, batch in enumerate(batches):
            write_backdated_file(tmp_path / "in", index, batch)
            if index == 1:
                with pytest.raises(Exception, match="the power is out"):
                    process_available_files()
            process_available_files()

    return run


def test_earliest_file_is_staged_exactly_once(spark, tmp_path, run_stream):
    location = str(tmp_path / "staging")
    create_local_dataframe(spark, STAGED_ROWS, schemas.STAGED_VOTES).write.parquet(
        str(tmp_path / "old")
    )
    StagingArea(spark, location).adopt(str(tmp_path / "old"))
    run_stream(
        lambda files_df: count_ingest.start(files_df, location),
        make_file_batches(spark),
        schemas.COUNT_FILES,
    )
    staging = StagingArea(spark, location)
    assert_same_rows(
        summarize_shards(staging).select("gemeente_id", "path", "n_rows", "votes"),
        [("01", "early.eml.xml", 1, 8), ("08", None, 1, None), ("09", None, 1, 100)],
    )
    assert collect_rows(staging.log().filter("reason IS NOT NULL").select("path")) == [
        ("cut.eml.xml",)
    ]


def test_party_totals_exclude_superseded_counts(spark, tmp_path, run_stream):
    location = str(tmp_path / "totals")
    staged_df = create_local_dataframe(spark, STAGED_ROWS, schemas.STAGED_VOTES)
    run_stream(
        lambda files_df: party_totals.start(files_df, staged_df, location),
        make_file_batches(spark),
        schemas.COUNT_FILES,
    )
    expected = [(1, 4, 1, 0.2), (2, 16, 1, 0.8), (None, 0, 1, 0.0)]
    assert_same_rows(party_totals.read(spark, location), expected)


def test_late_file_is_counted_in_its_event_time_hour(spark, tmp_path, run_stream):
    location = str(tmp_path / "progress")
    run_stream(
        lambda files_df: progress.start(files_df, location),
        make_file_batches(spark),
        schemas.COUNT_FILES,
    )
    expected = [
        (minutes_after_close(0), 2, 1, 1, 1, 8),
        (minutes_after_close(60), 3, 0, 2, 3, 23),
    ]
    assert_same_rows(progress.read(spark, location), expected)


def test_station_totals_accumulate_across_batches(spark, tmp_path, run_stream):
    batches = [
        [("a", 2, 5), ("a", None, 50), (None, 1, 1), ("blank", 1, None)],
        [("a", 1, 3), ("zero", 1, 0), (None, 2, 2)],
        [("a", 1, 2), ("blank", 1, None)],
    ]
    schema = "bureau_id string, party_id int, votes int"
    location = str(tmp_path / "stations")
    tables = [create_local_dataframe(spark, rows, schema).toArrow() for rows in batches]
    run_stream(
        lambda votes_df: station_totals.start(votes_df, location), tables, schema
    )
    assert_same_rows(
        station_totals.read(spark, location),
        [
            ("a", 4, 60, 1, 5),
            (None, 2, 3, 2, 2),
            ("blank", 2, None, None, None),
            ("zero", 1, 0, None, None),
        ],
    )
    assert len(TableStore(spark, location).loads(station_totals.TABLE)) == 1


def test_station_totals_reflect_recounts_upserted_into_staging(spark, tmp_path):
    staging = StagingArea(spark, str(tmp_path / "staging"))
    location = str(tmp_path / "stations")
    create_local_dataframe(spark, STAGED_ROWS, schemas.STAGED_VOTES).write.parquet(
        str(tmp_path / "old")
    )
    staging.adopt(str(tmp_path / "old"))
    non_numeric_xml = simple_count_xml("09", 3).replace(">3<", ">x<")
    deliveries = [
        [CITY_XML],
        [simple_count_xml("0014", 9), simple_count_xml("0014", 6), non_numeric_xml],
        [],
    ]
    arrival_minutes = count()
    for contents in deliveries:
        for content in contents:
            files_df = delivery(
                spark, {"a.eml.xml": content}, {"a.eml.xml": next(arrival_minutes)}
            )
            upsert_counts(files_df, staging)
        station_totals.start_totals_stream(
            spark, staging.location, location
        ).awaitTermination()
    assert_same_rows(
        station_totals.read(spark, location),
        [
            ("0014::SB1", 1, 6, 1, 6),
            *[(f"0{n}::SB1", 1, None, None, None) for n in (8, 9)],
        ],
    )


def test_delivery_directory_is_ingested_incrementally(spark, tmp_path):
    staging_path = str(tmp_path / "staging")
    for number in (1, 2):
        files = {f"count {number}.eml.xml": simple_count_xml(f"0{number}", number)}
        delivery_dir = write_files(
            tmp_path / "in", {**files, "old/x.eml.xml": simple_count_xml("7", 7)}
        )
        count_ingest.start(
            stream_delivery_files(spark, delivery_dir), staging_path
        ).awaitTermination()
    summary_df = summarize_shards(StagingArea(spark, staging_path)).select(
        "path", "votes"
    )
    assert_same_rows(summary_df, [("count 1.eml.xml", 1), ("count 2.eml.xml", 2)])


def test_backlog_is_fully_ingested_in_multiple_batches(spark, tmp_path):
    files = {
        f"{number}.eml.xml": simple_count_xml(str(number), number)
        for number in range(3)
    }
    files["_hidden.eml.xml"] = simple_count_xml("9", 9)
    delivery_dir = write_files(tmp_path / "in", files)
    staging_path = str(tmp_path / "staging")
    main(
        [
            "watch",
            "--delivery",
            delivery_dir,
            "--staging",
            staging_path,
            "--files-per-batch",
            "2",
        ],
        spark,
    )
    assert StagingArea(spark, staging_path).notes["batch"] == 1
    assert StagingArea(spark, staging_path).votes().count() == 4


def test_count_ingest_matches_reference(spark, data_dir):
    earliest_files = plain.select_file_per_municipality(
        data_dir, lambda files: min(files, key=lambda f: f.received_at)
    )
    expected = [
        (
            key,
            file.path,
            file.received_at,
            len(file.rows),
            sum(row[-1] or 0 for row in file.rows),
        )
        for key, file in earliest_files.items()
        if key not in plain.read_staged_shards(data_dir)
    ]
    assert_same_rows(queries.stream_count_ingest(spark, data_dir), expected)


def test_party_totals_match_reference(spark, data_dir):
    latest_shards = {
        key: file.rows for key, file in plain.get_latest_files(data_dir).items()
    }
    rows = [
        row
        for shard in (plain.read_staged_shards(data_dir) | latest_shards).values()
        for row in shard
    ]
    total_votes = sum(row[-1] or 0 for row in rows)
    expected = []
    for party_id, party_rows in plain.group_by_key(rows, lambda row: row[6]).items():
        votes = sum(row[-1] or 0 for row in party_rows)
        expected.append(
            (party_id, votes, len({row[0] for row in party_rows}), votes / total_votes)
        )
    assert_same_rows(queries.stream_party_totals(spark, data_dir), expected)


def test_progress_groups_by_utc_hour_regardless_of_session_time_zone(spark, data_dir):
    files = [file for file in plain.count_files(data_dir) if file.has_count_name]
    files_by_hour = plain.group_by_key(
        files, lambda f: f.received_at.replace(minute=0, second=0, microsecond=0)
    )
    expected = []
    for hour, received_files in files_by_hour.items():
        valid_files = [file for file in received_files if file.is_sound]
        counts = len({file.gemeente_id for file in valid_files}), sum(
            len(f.stations) for f in valid_files
        )
        votes = sum(row[-1] or 0 for file in valid_files for row in file.rows)
        expected.append(
            (
                hour,
                len(received_files),
                len(received_files) - len(valid_files),
                *counts,
                votes,
            )
        )
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_same_rows(queries.stream_reporting_progress(session, data_dir), expected)
