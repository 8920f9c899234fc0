"""Builders for test count files. All names and counts are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

from tallyard import schemas
from tallyard.operators.tables import create_local_dataframe

POLLS_CLOSE = datetime(2024, 4, 17, 19, tzinfo=UTC)


def party_header_xml(party_id, name, reported_total="") -> str:
    return (
        f'<Selection><AffiliationIdentifier Id="{party_id}"><RegisteredName>{name}'
        f"</RegisteredName></AffiliationIdentifier><ValidVotes>{reported_total}</ValidVotes></Selection>"
    )


def candidate(position, votes) -> str:
    return (
        f'<Selection><Candidate><CandidateIdentifier Id="{position}"/></Candidate>'
        f"<ValidVotes>{votes}</ValidVotes></Selection>"
    )


def party_list_xml(party_id, name, *votes: int) -> str:
    candidates_xml = "".join(
        candidate(position, count) for position, count in enumerate(votes, 1)
    )
    return party_header_xml(party_id, name, sum(votes)) + candidates_xml


def station(bureau_id: str, label: str, *children: str) -> str:
    return (
        f'<ReportingUnitVotes><ReportingUnitIdentifier Id="{bureau_id}">{label}'
        f"</ReportingUnitIdentifier>{''.join(children)}</ReportingUnitVotes>"
    )


def count_document_xml(
    gemeente_id: str, *children: str, name="Stad", region=("1", "Noord")
) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8"?><EML xmlns="urn:oasis:names:tc:evs:schema:eml">'
        f'<ManagingAuthority><AuthorityIdentifier Id="{gemeente_id}">{name}</AuthorityIdentifier>'
        "</ManagingAuthority><Count><Election><Contests><Contest>"
        f'<ContestIdentifier Id="{region[0]}"><ContestName>{region[1]}</ContestName>'
        f"</ContestIdentifier>{''.join(children)}</Contest></Contests></Election></Count></EML>"
    )


def simple_count_xml(gemeente_id: str, *votes: int, party_id: int = 1) -> str:
    """Build a count document with one polling station and one party."""
    party_xml = party_list_xml(party_id, "Alfa", *votes)
    return count_document_xml(
        gemeente_id, station(f"{gemeente_id}::SB1", "Stembureau Hal", party_xml)
    )


def minutes_after_close(minutes: int) -> datetime:
    return POLLS_CLOSE + timedelta(minutes=minutes)


def delivery(
    spark, contents: dict[str, str], delay_minutes: dict[str, int] | None = None
):
    """Build a DataFrame of count files, each received at poll close plus its `delay_minutes`, if any."""
    rows = [
        (path, minutes_after_close((delay_minutes or {}).get(path, 0)), text)
        for path, text in contents.items()
    ]
    return create_local_dataframe(spark, rows, schemas.COUNT_FILES)


def write_files(directory: Path, contents: dict[str, str | bytes]) -> str:
    for path, content in contents.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)
