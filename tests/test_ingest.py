"""Tests for staging deliveries and upserting recounts. The malformed files are synthetic."""

import os
import re
from pathlib import Path

import pytest
from tallyard.ingest import queries
from tallyard.ingest.recounts import diff_recounts, upsert_counts
from tallyard.ingest.summaries import summarize_shards
from tallyard.sources.staging import StagingArea
from tests.support import plain_readers as plain
from tests.support.documents import delivery, simple_count_xml, write_files
from tests.support.election import CITY_XML
from tests.support.rows import assert_same_rows, collect_rows


def read_staged_votes(spark, location) -> list[tuple]:
    return sorted(
        collect_rows(
            StagingArea(spark, str(location)).votes().select("gemeente_id", "votes")
        )
    )


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.mark.parametrize("packed", [False, True])
def test_upsert_overwrites_municipality_with_latest_valid_count(
    spark, tmp_path, packed
):
    staging = StagingArea(spark, str(tmp_path), packed)
    initial_files = {
        "city.eml.xml": CITY_XML,
        "k.eml.xml": simple_count_xml("2", 1),
        "z.eml.xml": simple_count_xml("3", 1),
    }
    upsert_counts(delivery(spark, initial_files), staging)
    recount_files = {
        "old.eml.xml": simple_count_xml("0014", 1),
        "tie b.eml.xml": simple_count_xml("0014", 2),
        "tie a.eml.xml": simple_count_xml("0014", 3),
        "unsound.eml.xml": simple_count_xml("0014", 4)[:-9],
        "no candidates.eml.xml": simple_count_xml("3"),
    }
    recounts_df = delivery(
        spark, recount_files, dict(zip(recount_files, [1, 5, 5, 9, 9]))
    )
    expected = [
        ("0014", "tie a.eml.xml", 1, 1, 3),
        ("2", "k.eml.xml", 1, 1, 1),
        ("3", "no candidates.eml.xml", 0, 0, None),
    ]
    for batch_df in (recounts_df, recounts_df, delivery(spark, initial_files)):
        staging = StagingArea(spark, str(tmp_path))
        upsert_counts(batch_df, staging)
        assert_same_rows(summarize_shards(staging).drop("received_at"), expected)
    assert staging.log().filter("status = 'rejected'").first().path == "unsound.eml.xml"
    assert any(tmp_path.glob("shards/*/gemeente_id=*")) != packed


def test_apply_recounts_matches_reference(spark, data_dir):
    shards = plain.read_staged_shards(data_dir)
    outcomes = {key: ("kept", None, rows) for key, rows in shards.items()}
    for key, file in plain.get_latest_files(data_dir).items():
        outcomes[key] = (
            "replaced" if key in shards else "inserted",
            file.path,
            file.rows,
        )
    expected = [
        (key, *action_and_path, *plain.compute_shard_stats(rows))
        for key, (*action_and_path, rows) in outcomes.items()
    ]
    assert_same_rows(queries.apply_recounts(spark, data_dir), expected)


def test_recount_differences_match_reference(spark, data_dir):
    def sum_votes_by_key(rows) -> dict:
        groups = plain.group_by_key(rows, lambda row: (row[0], row[4], row[6], row[8]))
        return {
            key: plain.total(row[-1] for row in rows) for key, rows in groups.items()
        }

    shards = plain.read_staged_shards(data_dir)
    latest_files = plain.get_latest_files(data_dir)
    expected = []
    for gemeente_id in shards.keys() & latest_files.keys():
        old_votes, new_votes = sum_votes_by_key(shards[gemeente_id]), sum_votes_by_key(
            latest_files[gemeente_id].rows
        )
        for key in {key for key, _ in old_votes.items() ^ new_votes.items()}:
            change_type = (
                "added"
                if key not in old_votes
                else "removed" if key not in new_votes else "changed"
            )
            expected.append((*key, old_votes.get(key), new_votes.get(key), change_type))
    assert_same_rows(queries.recount_differences(spark, data_dir), expected)
