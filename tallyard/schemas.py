"""Input schemas. Area and station IDs are strings to preserve leading zeros.

A kieskring is an electoral region, a gemeente a municipality and a bureau a polling station.
"""

COUNT_FILES = "path string, received_at timestamp, content string"

STAGED_VOTES = (
    "gemeente_id string, gemeente string, kieskring_id string, kieskring string, "
    "bureau_id string, bureau string, party_id int, party string, candidate_nr int, votes int"
)

CANDIDATE_LISTS = (
    "kieskring string, politieke_groepering string, nr string, roepnaam string, "
    "tussenvoegsel string, achternaam string, geslacht string, taal string"
)

CANDIDATE_FILES = "path string, content string"

POSTCODE_SHAPES = "fid bigint, postcode6 string, aantal_inwoners int, geom binary"

ENDORSED_NAMES = "full_name string"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, such as those above."""
    return [field.split()[0] for field in schema.split(",")]
