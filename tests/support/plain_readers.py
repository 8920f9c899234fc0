"""Standard-library reference parsers for count files and candidate overviews, used to verify Spark."""

import csv
import io
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from functools import cache, cached_property
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from tallyard.sources.candidate_csv import HEADER_TO_COLUMN
from tests.support.rows import read_input_rows

CONTEST_XPATH = "Count/Election/Contests/Contest"
AUTHORITY_XPATH = "ManagingAuthority/AuthorityIdentifier"


def parse_int(text: str | None) -> int | None:
    is_integer = text is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", text)
    return int(text) if is_integer and -(2**31) <= int(text) < 2**31 else None


def find_text(element: Element, path: str) -> str | None:
    return (element.findtext(path) or "").strip() or None


def find_id(element: Element, path: str) -> str | None:
    node = element.find(path)
    return None if node is None else node.get("Id", "").strip() or None


def is_header(selection: Element) -> bool:
    return selection.find("AffiliationIdentifier") is not None


def get_valid_votes(selection: Element) -> int | None:
    return parse_int(find_text(selection, "ValidVotes"))


def get_party_id(selection: Element) -> int | None:
    return parse_int(find_id(selection, "AffiliationIdentifier"))


def total(values) -> int | None:
    """Sum with SQL semantics: ignore nulls and return None if no values remain."""
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def group_by_key(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


@dataclass
class CountFile:
    path: str
    received_at: datetime
    content: str

    @property
    def has_count_name(self) -> bool:
        return "/" not in self.path and self.path.endswith(".eml.xml")

    @cached_property
    def root(self) -> Element:
        try:
            root = ElementTree.fromstring(self.content)
        except ElementTree.ParseError:
            return Element("unreadable")
        for element in root.iter():
            element.tag = element.tag.rpartition("}")[2]
        return root

    @property
    def gemeente_id(self) -> str | None:
        return find_id(self.root, AUTHORITY_XPATH)

    @property
    def stations(self) -> list[Element]:
        return self.root.findall(f"{CONTEST_XPATH}/ReportingUnitVotes")

    @property
    def is_sound(self) -> bool:
        first_selections = [station.find("Selection") for station in self.stations]
        return bool(
            self.has_count_name
            and self.root.tag == "EML"
            and re.fullmatch("[0-9]+", self.gemeente_id or "")
            and first_selections
            and all(
                selection is not None and is_header(selection)
                for selection in first_selections
            )
        )

    @cached_property
    def traced_rows(self) -> list[tuple]:
        """Return the ten staged columns, prefixed with lineage: path, station and selection number."""
        region_xpath = f"{CONTEST_XPATH}/ContestIdentifier"
        area_fields = (self.gemeente_id, find_text(self.root, AUTHORITY_XPATH))
        area_fields += (
            find_id(self.root, region_xpath),
            find_text(self.root, f"{region_xpath}/ContestName"),
        )
        rows = []
        for station_nr, station in enumerate(self.stations, 1):
            station_fields = [
                extract(station, "ReportingUnitIdentifier")
                for extract in (find_id, find_text)
            ]
            for selection_nr, selection in enumerate(station.findall("Selection"), 1):
                if is_header(selection):
                    party_name = find_text(
                        selection, "AffiliationIdentifier/RegisteredName"
                    )
                    party_fields = get_party_id(selection), party_name
                else:
                    position = parse_int(
                        find_id(selection, "Candidate/CandidateIdentifier")
                    )
                    lineage = self.path, station_nr, selection_nr
                    rows.append(
                        (
                            *lineage,
                            *area_fields,
                            *station_fields,
                            *party_fields,
                            position,
                            get_valid_votes(selection),
                        )
                    )
        return rows

    @property
    def rows(self) -> list[tuple]:
        return [row[3:] for row in self.traced_rows]


@cache
def count_files(data_dir: str) -> list[CountFile]:
    """Return all delivered count files, sorted by path."""
    return [CountFile(*row) for row in sorted(read_input_rows(data_dir, "count_files"))]


@cache
def read_staged_shards(data_dir: str) -> dict[str, list[tuple]]:
    return group_by_key(read_input_rows(data_dir, "staged_votes"), lambda row: row[0])


def read_valid_files(data_dir: str) -> list[CountFile]:
    return [file for file in count_files(data_dir) if file.is_sound]


def select_file_per_municipality(data_dir: str, selector) -> dict[str, CountFile]:
    """Select one file per municipality by applying `selector` to its valid files, sorted by path."""
    files_by_municipality = group_by_key(
        read_valid_files(data_dir), lambda file: file.gemeente_id
    )
    return {
        gemeente_id: selector(files)
        for gemeente_id, files in files_by_municipality.items()
    }


def get_latest_files(data_dir: str) -> dict[str, CountFile]:
    return select_file_per_municipality(
        data_dir, lambda files: max(files, key=lambda file: file.received_at)
    )


def get_newly_loaded_files(data_dir: str) -> list[CountFile]:
    first_files = select_file_per_municipality(data_dir, lambda files: files[0])
    return [
        file
        for gemeente_id, file in first_files.items()
        if gemeente_id not in read_staged_shards(data_dir)
    ]


def compute_shard_stats(rows: list[tuple]) -> tuple:
    """Return a shard's row count, distinct station count and total votes."""
    return (
        len(rows),
        len({row[4] for row in rows} - {None}),
        total(row[-1] for row in rows),
    )


def parse_overview_entries(content: str) -> list[tuple]:
    """Parse one CSV file, deduplicate its entries and cast the position to an integer."""
    buffer = io.StringIO(
        content.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline=""
    )
    header, *rows = [row for row in csv.reader(buffer, delimiter=";") if row] or [[]]
    if not set(HEADER_TO_COLUMN) <= set(header):
        return []
    records = [
        {k: v for k, v in zip(header, row) if v not in ("", "NA")} for row in rows
    ]
    entries = {tuple(map(record.get, HEADER_TO_COLUMN)) for record in records}
    return [(*entry[:2], parse_int(entry[2]), *entry[3:]) for entry in entries]


def read_archived_entries(data_dir: str) -> list[tuple]:
    files = read_input_rows(data_dir, "candidate_files")
    return [
        (path, *entry)
        for path, content in files
        for entry in parse_overview_entries(content)
    ]
