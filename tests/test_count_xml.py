"""Tests for parsing EML count documents. The malformed documents are synthetic."""

import re

from tallyard.audit import queries as audit
from tallyard.audit.documents import (
    find_contest_total_mismatches,
    find_party_subtotal_mismatches,
)
from tallyard.ingest import queries as ingest
from tallyard.ingest.summaries import compute_turnout
from tallyard.sources import count_xml
from tests.support import plain_readers as plain
from tests.support.documents import (
    candidate,
    delivery,
    count_document_xml,
    party_header_xml,
    party_list_xml,
    station,
)
from tests.support.election import ISLAND_XML
from tests.support.rows import assert_same_rows, collect_rows

PARTY_LIST_XML = party_list_xml(1, "Alfa", 3)
CUSTOM_NAMESPACE_XML = re.sub(
    ' xmlns="[^"]*"', ' xmlns="urn:own" xmlns:e="urn:own"', ISLAND_XML
)
BILLION_LAUGHS_ENTITIES = "".join(
    f'<!ENTITY e{level} "{"&e%d;" % (level + 1) * 10}">' for level in range(12)
)

EQUIVALENT_ISLAND_DOCUMENTS = {
    "many lines": ISLAND_XML.replace("><", ">\r\n\t<") + "\n",
    "no namespace": re.sub(' xmlns="[^"]*"', "", ISLAND_XML),
    "prefixed": re.sub(r"<(/?)(?=[A-Z])", r"<\1e:", ISLAND_XML).replace(
        "xmlns=", "xmlns:e="
    ),
    "byte order mark": "\N{ZERO WIDTH NO-BREAK SPACE}" + ISLAND_XML,
    "no declaration": ISLAND_XML[ISLAND_XML.index("<EML") :],
    "doctype": ISLAND_XML.replace("<EML", "<?style none?>\n<!DOCTYPE EML>\n<EML"),
    "comments": ISLAND_XML.replace("Dorpshuis", "Dorps<!-- </EML> -->huis")
    + "<!-- end -->",
    "cdata": ISLAND_XML.replace("Dorpshuis", "<![CDATA[Dorps]]>huis"),
    "entities": ISLAND_XML.replace("Eiland", "&#69;iland"),
    "padding": ISLAND_XML.replace("<ValidVotes>", "<ValidVotes>\n ").replace(
        '"0088"', "' 0088 '"
    ),
    "extra elements": ISLAND_XML.replace(
        "<Selection>", "<Note><Selection/></Note><Selection><X/>"
    ),
    "element after a count": ISLAND_XML.replace(
        "</ValidVotes>", "<Note>7</Note></ValidVotes>"
    ),
    "element in a name": ISLAND_XML.replace("Alfa", "<X/>Al<Note/>fa").replace(
        "West", "West<X/>"
    ),
    "element in a label": ISLAND_XML.replace(" (postcode", "<br/> (postcode"),
    "instruction in a label": ISLAND_XML.replace(" (postcode", "<?x y?> (postcode"),
    "prefixed counts": CUSTOM_NAMESPACE_XML.replace("ValidVotes>", "e:ValidVotes>"),
    "prefixed children": re.sub(
        r"<(/?)(?!EML)(?=[A-Z])", r"<\1e:", CUSTOM_NAMESPACE_XML
    ),
    "foreign namesake": ISLAND_XML.replace(
        "<Selection>", '<o:Selection xmlns:o="o"/><Selection>'
    ),
    "other case": ISLAND_XML.replace(
        "<Selection>", "<selection>note</selection><Selection>"
    ),
    "attribute in other case": ISLAND_XML.replace('Id="1"', 'Id="1" id="9"'),
    "declared entities": ISLAND_XML.replace("Eiland", "&name;").replace(
        "<EML", """<!DOCTYPE EML [<!ENTITY end 'land'><!ENTITY name "Ei&end;">]><EML"""
    ),
}

INVALID_DOCUMENTS = {
    "empty": ("", "is empty"),
    "prose": ("The count follows later.", "not one EML document"),
    "cut off": (ISLAND_XML[:-40], "not well-formed"),
    "root left open": (ISLAND_XML.removesuffix("</EML>"), "not well-formed"),
    "bare ampersand": (ISLAND_XML.replace("Alfa", "A & B"), "not well-formed"),
    "bad comment": (
        ISLAND_XML.replace("<Count>", "<!-- a -- b --><Count>"),
        "not well-formed",
    ),
    "comment in a tag": (
        ISLAND_XML.replace("<Count>", "<Cou<!-- -->nt>"),
        "not well-formed",
    ),
    "comment in a reference": (
        ISLAND_XML.replace("Alfa", "&a<!-- -->mp;"),
        "not well-formed",
    ),
    "unknown entity": (ISLAND_XML.replace("Alfa", "&name;"), "not well-formed"),
    "entity flood": (
        ISLAND_XML.replace("Alfa", "&e0;").replace(
            "<EML", f"<!DOCTYPE EML [{BILLION_LAUGHS_ENTITIES}]><EML"
        ),
        "not well-formed",
    ),
    "other root": (ISLAND_XML.replace("EML", "Other"), "not one EML document"),
    "lower-case root": (ISLAND_XML.replace("EML", "eml"), "not one EML document"),
    "trailing text": (ISLAND_XML + "junk", "not one EML document"),
    "trailing element": (ISLAND_XML + "<More/>", "not one EML document"),
    "two roots": (
        ISLAND_XML + ISLAND_XML[ISLAND_XML.index("<EML") :],
        "not one EML document",
    ),
    "id with a letter": (
        count_document_xml("00x8", station("s", "", PARTY_LIST_XML)),
        "no municipality id",
    ),
    "empty id": (
        count_document_xml("", station("s", "", PARTY_LIST_XML)),
        "no municipality id",
    ),
    "only totals": (
        count_document_xml("1", f"<TotalVotes>{PARTY_LIST_XML}</TotalVotes>"),
        "no stations",
    ),
    "bare station": (
        count_document_xml(
            "1", station("s", "", PARTY_LIST_XML), "<ReportingUnitVotes/>"
        ),
        "header",
    ),
    "no selections": (
        count_document_xml("1", station("s", "", PARTY_LIST_XML), station("t", "")),
        "header",
    ),
    "candidate first": (
        count_document_xml("1", station("s", "", candidate(1, 2), PARTY_LIST_XML)),
        "header",
    ),
}


def parse_documents(spark, *contents: str):
    files = {f"{index}.eml.xml": content for index, content in enumerate(contents)}
    return count_xml.parse_valid_documents(delivery(spark, files), totals=True)


def test_equivalent_documents_parse_to_same_rows(spark):
    files = {
        f"{name}.eml.xml": content
        for name, content in EQUIVALENT_ISLAND_DOCUMENTS.items()
    }
    votes_df = count_xml.explode_votes(
        count_xml.parse_valid_documents(delivery(spark, files))
    )
    expected = [
        row
        for path in files
        for row in plain.CountFile(path, None, ISLAND_XML).traced_rows
    ]
    assert len(expected) == 4 * len(files)
    assert_same_rows(votes_df, expected)


def test_invalid_documents_report_rejection_reason(spark):
    files_df = delivery(
        spark, {name: content for name, (content, _) in INVALID_DOCUMENTS.items()}
    )
    reasons = dict(
        collect_rows(count_xml.parse_documents(files_df).select("path", "reason"))
    )
    assert {
        name: reasons[name]
        for name, (_, expected) in INVALID_DOCUMENTS.items()
        if expected not in str(reasons[name])
    } == {}


def test_candidates_inherit_party_id_and_name_from_same_header(spark):
    first_station = station(
        "a",
        "<![CDATA[<!-- kept -->]]>",
        party_list_xml(1, "Alfa", 7),
        party_header_xml(2, "Empty"),
        party_header_xml(3, ""),
        candidate(1, "1.5"),
        candidate("7b", " +4 "),
        party_header_xml("?", "Gamma"),
        candidate(1, 2**31),
        "<Selection/>",
    )
    votes_df = count_xml.explode_votes(
        parse_documents(
            spark,
            count_document_xml("07", first_station, station("", "", PARTY_LIST_XML)),
        )
    )
    columns = [
        "station_nr",
        "selection_nr",
        "bureau",
        "party_id",
        "party",
        "candidate_nr",
        "votes",
    ]
    assert collect_rows(votes_df.select(*columns)) == [
        (1, 2, "<!-- kept -->", 1, "Alfa", 1, 7),
        (1, 5, "<!-- kept -->", 3, None, 1, None),
        (1, 6, "<!-- kept -->", 3, None, None, 4),
        (1, 8, "<!-- kept -->", None, "Gamma", 1, None),
        (1, 9, "<!-- kept -->", None, "Gamma", None, None),
        (2, 2, None, 1, "Alfa", 1, 3),
    ]


def test_selection_in_cdata_or_comment_is_not_parsed_as_vote(spark):
    selection_xml = candidate(9, 99)
    content = count_document_xml(
        "07",
        station(
            "a",
            f"<![CDATA[[1] {selection_xml}]]>",
            PARTY_LIST_XML,
            f"<!--{selection_xml}-->",
        ),
    )
    votes_df = count_xml.explode_votes(parse_documents(spark, content))
    assert collect_rows(votes_df.select("bureau", "candidate_nr", "votes")) == [
        (f"[1] {selection_xml}", 1, 3)
    ]


def test_stations_inherit_region_from_their_contest(spark):
    contest_boundary = '</Contest><Contest/><Contest><ContestIdentifier Id="2"/>'
    content = count_document_xml(
        "07",
        station("a", "", PARTY_LIST_XML),
        contest_boundary,
        station("b", "", PARTY_LIST_XML),
    )
    votes_df = count_xml.explode_votes(parse_documents(spark, content))
    assert collect_rows(votes_df.select("bureau_id", "kieskring_id")) == [
        ("a", "1"),
        ("b", "2"),
    ]


def test_turnout_requires_all_four_counts(spark):
    def build_station_xml(eligible_voters, *rejected: tuple[str, str]) -> str:
        rejected_elements = [
            f'<RejectedVotes ReasonCode="{reason}">{n}</RejectedVotes>'
            for reason, n in rejected
        ]
        counts_xml = f"<Cast>{eligible_voters}</Cast><TotalCounted>3</TotalCounted>"
        return station("s", "", PARTY_LIST_XML, counts_xml, *rejected_elements)

    content = count_document_xml(
        "1",
        build_station_xml(5, ("blanco", "2"), ("ongeldig", "1"), ("blanco", "9")),
        build_station_xml(0, ("blanco", "2"), ("ongeldig", "1")),
        build_station_xml(5, ("blanco", "x"), ("ongeldig", "1"), ("blanco", "9")),
        build_station_xml(5),
    )
    turnout_df = compute_turnout(parse_documents(spark, content)).select(
        "invalid_votes", "blank_votes", "turnout"
    )
    assert collect_rows(turnout_df) == [
        (1, 2, 1.2),
        (1, 2, None),
        (1, None, None),
        (None, None, None),
    ]


def test_detects_mismatches_between_stated_and_counted_totals(spark):
    selections = [
        PARTY_LIST_XML,
        party_header_xml(2, "Beta", 9),
        candidate(1, 4),
        party_header_xml(3, "Gamma"),
        party_header_xml(4, "Delta", 0),
    ]
    totals_xml = f"<TotalVotes>{party_header_xml(1, 'Alfa', 1)}{party_header_xml(1, 'Alfa', 2)}{party_header_xml(5, '', 8)}"
    document_with_totals = count_document_xml(
        "1", totals_xml, candidate(1, 8), "</TotalVotes>", station("s", "", *selections)
    )
    documents_df = parse_documents(
        spark,
        document_with_totals,
        count_document_xml("2", station("t", "", PARTY_LIST_XML)),
    )
    assert_same_rows(
        find_party_subtotal_mismatches(documents_df).select(
            "selection_nr", "party_id", "stated", "counted"
        ),
        [(3, 2, 9, 4), (5, 3, None, 0)],
    )
    assert_same_rows(
        find_contest_total_mismatches(documents_df).drop("path"),
        [
            (2, "1", None, 4, None),
            (5, "1", 8, 0, 8),
            (1, "2", None, 3, None),
        ],
    )


def test_flatten_count_documents_matches_reference(spark, data_dir):
    expected = [
        row for file in plain.read_valid_files(data_dir) for row in file.traced_rows
    ]
    assert_same_rows(ingest.flatten_count_documents(spark, data_dir), expected)


def test_station_turnout_matches_reference(spark, data_dir):
    rejected_xpaths = [
        f"RejectedVotes[@ReasonCode='{code}']" for code in ("ongeldig", "blanco")
    ]
    expected = []
    for file in plain.read_valid_files(data_dir):
        for station_nr, unit in enumerate(file.stations, 1):
            id_and_name = [
                getter(unit, "ReportingUnitIdentifier")
                for getter in (plain.find_id, plain.find_text)
            ]
            eligible_voters, *ballot_counts = [
                plain.parse_int(plain.find_text(unit, xpath))
                for xpath in ("Cast", "TotalCounted", *rejected_xpaths)
            ]
            turnout = (
                sum(ballot_counts) / eligible_voters
                if (eligible_voters or 0) > 0 and None not in ballot_counts
                else None
            )
            expected.append(
                (
                    file.path,
                    station_nr,
                    file.gemeente_id,
                    *id_and_name,
                    eligible_voters,
                    *ballot_counts,
                    turnout,
                )
            )
    assert_same_rows(ingest.station_turnout(spark, data_dir), expected)


def test_party_subtotal_check_matches_reference(spark, data_dir):
    subtotals = []
    for file in plain.read_valid_files(data_dir):
        for station_nr, unit in enumerate(file.stations, 1):
            bureau_id = plain.find_id(unit, "ReportingUnitIdentifier")
            for selection_nr, selection in enumerate(unit.findall("Selection"), 1):
                votes = plain.get_valid_votes(selection)
                party_id = plain.get_party_id(selection)
                if plain.is_header(selection):
                    subtotals.append(
                        [
                            file.path,
                            station_nr,
                            selection_nr,
                            bureau_id,
                            party_id,
                            votes,
                            0,
                        ]
                    )
                else:
                    subtotals[-1][-1] += votes or 0
    expected = [row for row in subtotals if row[-2] != row[-1]]
    assert_same_rows(audit.check_party_subtotals(spark, data_dir), expected)


def test_station_total_check_matches_reference(spark, data_dir):
    expected = []
    for file in plain.read_valid_files(data_dir):
        rows_by_station = plain.group_by_key(file.traced_rows, lambda row: row[1])
        for station_nr, unit in enumerate(file.stations, 1):
            stated = plain.parse_int(plain.find_text(unit, "TotalCounted"))
            counted = sum(row[-1] or 0 for row in rows_by_station.get(station_nr, []))
            if stated != counted:
                bureau_id = plain.find_id(unit, "ReportingUnitIdentifier")
                expected.append((file.path, station_nr, bureau_id, stated, counted))
    assert_same_rows(audit.check_station_totals(spark, data_dir), expected)


def test_contest_total_check_matches_reference(spark, data_dir):
    expected = []
    for file in plain.read_valid_files(data_dir):
        total_selections = file.root.findall(
            f"{plain.CONTEST_XPATH}/TotalVotes/Selection"
        )
        headers_by_party = plain.group_by_key(
            filter(plain.is_header, total_selections), plain.get_party_id
        )
        rows_by_party = plain.group_by_key(file.rows, lambda row: row[6])
        for party_id in {*headers_by_party, *rows_by_party} - {None}:
            stated = plain.total(
                map(plain.get_valid_votes, headers_by_party.get(party_id, []))
            )
            counted = sum(row[-1] or 0 for row in rows_by_party.get(party_id, []))
            difference = None if stated is None else stated - counted
            if difference != 0:
                key = file.path, party_id, file.gemeente_id
                expected.append((*key, stated, counted, difference))
    assert_same_rows(audit.check_contest_totals(spark, data_dir), expected)
