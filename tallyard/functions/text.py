"""Parse numbers, addresses and postcodes from string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, replace

from tallyard.functions.columns import as_column

# Match the two parts of a station label such as "Stembureau Kade 4 (postcode: 9733 AA)".
LOCATION_PATTERN = r"Stembureau (.+) \(postcode:"
POSTCODE_PATTERN = r"\(postcode: (\d{4} \w{2})\)"


def parse_integer(text: Column | str) -> Column:
    """Parse the trimmed text as a 32-bit integer, returning null for invalid input like '1.5'."""
    return as_column(text).try_cast("int")


def empty_to_null(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def extract_first_match(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of the first match of `pattern`, or null if there is none."""
    return empty_to_null(regexp_extract(text, pattern, 1))


def extract_station_location(label: Column | str) -> Column:
    """Extract the address from a station label, or null if the label has no postcode part."""
    return extract_first_match(label, LOCATION_PATTERN)


def extract_station_postcode(label: Column | str) -> Column:
    """Extract the first postcode from a station label, with the space removed."""
    return replace(extract_first_match(label, POSTCODE_PATTERN), lit(" "))
