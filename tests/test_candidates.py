"""Tests for candidate overview parsing, list resolution and person IDs. All people are fictional."""

import csv
import io
import random
import unicodedata

import pytest
import xxhash

from tallyard.candidates import queries
from tallyard.candidates.lists import deduplicate_entries, resolve_lists
from tallyard.candidates.people import MATCH_ATTRIBUTE_HEADERS, link_people
from tallyard.functions.names import full_name, person_id
from tallyard.operators.tables import create_local_dataframe
from tallyard.schemas import CANDIDATE_FILES
from tallyard.sources.candidate_csv import HEADER_TO_COLUMN, parse_overview_files
from tests.support import plain_readers as plain
from tests.support.documents import write_files
from tests.support.election import OVERVIEW_CSV
from tests.support.rows import assert_same_rows

CSV_HEADER = ";".join(HEADER_TO_COLUMN) + "\n"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def make_files_df(spark, contents: dict[str, str]):
    return create_local_dataframe(spark, contents.items(), CANDIDATE_FILES)


def generate_overview_csv(rng: random.Random) -> str:
    fragments = [
        "",
        "NA",
        "a",
        "É",
        " ",
        ";",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        "7",
        "07",
        ",",
    ]
    header = rng.sample([*HEADER_TO_COLUMN, "Extra"], len(HEADER_TO_COLUMN) + 1)
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        delimiter=";",
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        lineterminator=rng.choice(["\n", "\r\n"]),
    )
    writer.writerow(header)
    for _ in range(rng.randrange(8)):
        lengths = rng.choices(range(3), k=rng.choice([0, 3, 9, 9, 9, 11]))
        writer.writerow("".join(rng.choices(fragments, k=length)) for length in lengths)
    return rng.choice(["", BOM]) + buffer.getvalue()


def test_parser_matches_csv_module_on_edge_cases(spark):
    rng = random.Random(1)
    contents = {f"random {number}": generate_overview_csv(rng) for number in range(300)}
    contents |= {
        "empty": "",
        "stray quotes": CSV_HEADER + '1;Party "A;1;B"en;;;;\n2;"C" list;2',
        "blank first line": BOM + "\r\n" + OVERVIEW_CSV,
        "long cell": CSV_HEADER + '1;"' + 'a""\n' * 20_000 + '";1\n',
        "lacks a column": OVERVIEW_CSV.replace("Taal", "taal"),
    }
    expected = [
        (path, *entry)
        for path, text in contents.items()
        for entry in plain.parse_overview_entries(text)
    ]
    assert_same_rows(
        deduplicate_entries(parse_overview_files(make_files_df(spark, contents))),
        expected,
    )


def test_national_entries_take_precedence_with_regional_fallback(spark):
    lines = [
        "alle;A;1;National",
        "2;A;1;Shadowed",
        "alle;A;2;",
        "2;A;2;Fallback",
        "alle;;1;Nameless list",
        "1;;1;Shadowed too",
        "02;A;3;Padded region",
        "3;A;3;No such region",
        "Alle;A;4;Wrong case",
        "1;A;0;No position",
    ]
    files_df = make_files_df(
        spark,
        {"now": CSV_HEADER + "\n".join(lines), "then": CSV_HEADER + "2;A;1;Earlier"},
    )
    resolved_df = resolve_lists(
        deduplicate_entries(parse_overview_files(files_df)), ["path"], n_regions=2
    )
    assert_same_rows(
        resolved_df.select("kieskring_id", "list_kind", "first_name"),
        [
            *[
                (r, "national", name)
                for r in (1, 2)
                for name in ("National", "Nameless list")
            ],
            (2, "regional", "Fallback"),
            (2, "regional", "Earlier"),
        ],
    )


def test_null_infix_is_hashed_as_na_but_omitted_from_full_name(spark):
    expected_by_name = {
        ("Anna", None, "Bos"): ("Anna Bos", "3de48425"),
        ("Bram", "van der", "Meer"): ("Bram van der Meer", "b73f298a"),
        ("Chloé", None, "Smit"): ("Chloé Smit", "85a02c01"),
    }
    names_df = create_local_dataframe(
        spark, expected_by_name, "first_name string, infix string, last_name string"
    )
    assert_same_rows(
        names_df.select(full_name(), person_id()), expected_by_name.values()
    )


def test_linking_merges_name_variants_and_separates_namesakes(spark):
    records = {
        "plain": ("Chloé;van der;Smit-Bos;v;C.;Veer", "chloe"),
        "capitals": ("CHLOÉ;Van Der;SMIT-BOS ;v;C;VEER", "chloe"),
        "decomposed": (
            unicodedata.normalize("NFD", "Chloé;van der;Smit-Bos;v;C.;Veer"),
            "chloe",
        ),
        "infix moved": ('Chloe;;van der Smit Bos;v;C.;"Veer\n(abroad)"', "chloe"),
        "no details": ("Chloé;van der;Smit-Bos", "chloe"),
        "namesake 1": ("Jan;;Kok;m;J.;Dam", "jan of dam"),
        "namesake 1 again": ("jan;;kok;;;Dam", "jan of dam"),
        "namesake 2": ("Jan;;Kok;m;J.;Veer", "jan of veer"),
        "either": ("Jan;;Kok;m;J.;", "unknown jan"),
        "woman": ("Anne;;Wit;v;A.;Dam", "anne 1"),
        "man": ("Anne;;Wit;m;A.;Dam", "anne 2"),
    }
    header = "Taal;" + ";".join(
        [*list(HEADER_TO_COLUMN)[:-1], *MATCH_ATTRIBUTE_HEADERS]
    )
    contents = {
        path: f"{header}\nNL;1;A;1;{line}" for path, (line, _) in records.items()
    }
    linked_rows = link_people(
        parse_overview_files(make_files_df(spark, contents), MATCH_ATTRIBUTE_HEADERS)
    ).collect()

    actual_groups = plain.group_by_key(linked_rows, lambda row: row.person_key).values()
    expected_groups = plain.group_by_key(
        records, lambda path: records[path][1]
    ).values()
    assert sorted(sorted(row.path for row in rows) for rows in actual_groups) == sorted(
        map(sorted, expected_groups)
    )
    assert all(row.n_files == len(rows) for rows in actual_groups for row in rows)
    assert [row.path for row in linked_rows if row.is_ambiguous] == ["either"]


def test_linking_preserves_all_archived_records(spark, data_dir):
    linked_df = queries.link_candidates_across_files(spark, data_dir)
    expected = {
        (e[0], e[2], *e[4:8]) for e in plain.read_archived_entries(data_dir) if e[4]
    }
    assert_same_rows(linked_df.select(linked_df.columns[:6]).distinct(), expected)


def test_archived_person_ids_match_reference(spark, data_dir):
    named_entries = [
        entry for entry in plain.read_archived_entries(data_dir) if entry[4]
    ]
    expected = []
    for name, entries in plain.group_by_key(
        named_entries, lambda entry: entry[4:7]
    ).items():
        digest = xxhash.xxh32_hexdigest(" ".join(part or "NA" for part in name))
        expected.append(
            (*name, digest, len(entries), len({entry[0] for entry in entries}))
        )
    assert_same_rows(queries.candidate_person_ids(spark, data_dir), expected)


def test_archived_list_resolution_matches_reference(spark, data_dir):
    valid_entries = [
        e for e in plain.read_archived_entries(data_dir) if e[4] and (e[3] or 0) >= 1
    ]
    expected = []
    for (path, *slot_key), entries in plain.group_by_key(
        valid_entries, lambda e: (e[0], e[2], e[3])
    ).items():
        national_entries = [entry for entry in entries if entry[1] == "alle"]
        list_kind = "national" if national_entries else "regional"
        for region in range(1, 21):
            selected_entries = national_entries or [
                entry for entry in entries if entry[1] == str(region)
            ]
            expected += [
                (path, region, *slot_key, list_kind, *entry[4:7])
                for entry in selected_entries
            ]
    assert_same_rows(queries.resolve_archived_lists(spark, data_dir), expected)
