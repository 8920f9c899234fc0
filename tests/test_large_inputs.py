"""Scalability tests for steps that must stay cheap on large inputs. The counts are synthetic."""

import re

import pytest

from tallyard import schemas
from tallyard.operators import tables as table_operators
from tallyard.operators.tables import create_local_dataframe
from tallyard.sources import count_xml
from tallyard.sources.candidate_csv import parse_overview_cells
from tallyard.sources.folders import read_folder
from tallyard.sources.store import TableStore
from tallyard.warehouse import catalog
from tests.support import documents
from tests.support.rows import assert_same_rows

VOTE_SCHEMA = (
    "kieskring_id string, gemeente_id string, bureau_id string, "
    "party_id int, candidate_nr int, votes int"
)


@pytest.fixture
def session(spark):
    """Return a new session with automatic broadcast joins disabled."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return no_broadcast_session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def create_warehouse(spark, location, counts) -> TableStore:
    """Create a single-municipality warehouse from (station, party, position, votes) tuples."""
    staged_rows = [
        (
            "0014",
            "Stad",
            "1",
            "Noord",
            bureau_id,
            "Hal",
            party_id,
            "Alfa",
            position,
            votes,
        )
        for bureau_id, party_id, position, votes in counts
    ]
    candidate_rows = [
        ("alle", "Alfa", "1", name, None, "Bos", "v", "NL") for name in ("Anna", "Eva")
    ]
    store = TableStore(spark, str(location))
    catalog.write_warehouse(
        store,
        create_local_dataframe(spark, staged_rows, schemas.STAGED_VOTES),
        parse_overview_cells(
            create_local_dataframe(spark, candidate_rows, schemas.CANDIDATE_LISTS)
        ),
        create_local_dataframe(spark, [], schemas.POSTCODE_SHAPES),
    )
    return store


def test_recount_diff_uses_bounded_partition_size(
    session, tmp_path, plan_of, monkeypatch
):
    def make_votes_df(**votes_by_municipality):
        rows = [
            ("1", gemeente_id, None, 1, 1, n)
            for gemeente_id, counts in votes_by_municipality.items()
            for n in counts
        ]
        return create_local_dataframe(session, rows, VOTE_SCHEMA)

    store = TableStore(session, str(tmp_path))
    store.commit(
        replace={
            "vote": make_votes_df(kept=range(100), again=[2, 2, 2, None], emptied=[9])
        }
    )
    before = catalog.read_current_tables(store, ["vote"])
    recounted_df = create_local_dataframe(
        session, [("again",), ("emptied",)], "gemeente_id string"
    )
    appended_df = make_votes_df(again=[2, None, 3], new=[1] * 32)
    store.commit(append={"vote": appended_df, catalog.RECOUNTED: recounted_df})
    after = catalog.read_current_tables(store, ["vote"])
    assert "hashpartitioning" not in plan_of(after["vote"])

    changed_df = catalog.get_changed_municipalities(store)
    assert_same_rows(changed_df, [("again",), ("emptied",), ("new",)])
    for municipality_filter in (None, changed_df):
        assert_same_rows(
            catalog.diff_tables(before, after, municipality_filter),
            [("vote", 105, 3, 33, 135, 4987)],
        )

    monkeypatch.setattr(table_operators, "ROWS_PER_TASK", 1)
    assert table_operators.estimate_partition_count(after["vote"]) >= 135


def test_normalised_xml_element_count_is_independent_of_list_length(spark):
    list_lengths = {"short.eml.xml": 2, "long.eml.xml": 70_000}
    contents = {
        path: documents.simple_count_xml("0014", *range(n))
        for path, n in list_lengths.items()
    }
    files_df = documents.delivery(spark, contents)
    assert (
        len(
            {
                row.xml.count("<")
                for row in count_xml._with_normalised_xml(files_df).collect()
            }
        )
        == 1
    )

    votes_df = count_xml.explode_votes(count_xml.parse_valid_documents(files_df))
    expected = [
        (path, i + 2, i + 1, i) for path, n in list_lengths.items() for i in range(n)
    ]
    assert_same_rows(
        votes_df.select("path", "selection_nr", "candidate_nr", "votes"), expected
    )


def test_mixed_standard_and_irregular_selections_preserve_positions(spark):
    colliding_tags = (
        "<FoldedRun>8:8</FoldedRun><FoldedHeader>8:8:X</FoldedHeader><Candidate>"
    )
    selections = [
        documents.party_list_xml(1, " A: &amp; $1 ", 5, 6),
        documents.candidate("3 4:5", "x"),
        documents.candidate("04", 2**31),
        documents.party_list_xml(2, "Leeg"),
        documents.party_header_xml(" 3", "Gamma"),
        documents.candidate(1, 7).replace("<Candidate>", colliding_tags),
        documents.candidate(2, -1),
        documents.party_list_xml(4, "", 9),
        documents.party_list_xml(5, f"<![CDATA[{documents.candidate(1, 1)}]]>", 8),
    ]
    content = documents.count_document_xml(
        "0014", documents.station("a", "Hal", *selections)
    )
    files_df = documents.delivery(spark, {"a.eml.xml": content})
    votes_df = count_xml.explode_votes(count_xml.parse_valid_documents(files_df))
    assert_same_rows(
        votes_df.select("selection_nr", "party_id", "party", "candidate_nr", "votes"),
        [
            (2, 1, "A: & $1", 1, 5),
            (3, 1, "A: & $1", 2, 6),
            (4, 1, "A: & $1", None, None),
            (5, 1, "A: & $1", 4, None),
            (8, 3, "Gamma", 1, 7),
            (9, 3, "Gamma", 2, -1),
            (11, 4, None, 1, 9),
            (13, 5, documents.candidate(1, 1), 1, 8),
        ],
    )
    assert count_xml.parse_valid_documents(files_df, votes=False).first().n_rows == 8


@pytest.fixture
def small_files(session) -> dict[str, str]:
    """Return ten count files per core (at least 40) and set the session to one split per file."""
    session.conf.set("spark.sql.files.openCostInBytes", "128m")
    ids = range(max(40, 10 * session.sparkContext.defaultParallelism))
    return {
        f"{file_id}.eml.xml": documents.simple_count_xml(str(file_id), file_id)
        for file_id in ids
    }


def test_small_files_are_read_into_few_partitions(session, small_files, tmp_path):
    files_df = read_folder(session, documents.write_files(tmp_path, small_files))
    assert_same_rows(files_df.select("path", "content"), small_files.items())
    assert files_df.rdd.getNumPartitions() <= len(small_files) / 2


def get_range_shuffle_columns(plan: str) -> str:
    (columns,) = re.findall(
        r"Exchange\nInput .*: (.*)\nArguments: rangepartitioning", plan
    )
    return columns
