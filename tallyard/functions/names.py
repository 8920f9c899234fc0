"""Column expressions for a candidate's `first_name`, `infix` (e.g. "van der") and `last_name`."""

import unicodedata

import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, concat_ws, lit, nullif, trim
from pyspark.sql.types import StringType

NAME_PARTS = ("first_name", "infix", "last_name")

# Replaces a null name part in the string that is hashed into a person ID.
MISSING_PART_PLACEHOLDER = "NA"


def full_name() -> Column:
    """Join the name parts with spaces, skipping nulls, e.g. 'Anna Bos'."""
    return concat_ws(" ", *NAME_PARTS)


def person_id() -> Column:
    """Return an 8-digit hex ID derived only from the name, e.g. the XXH32 hash of 'Anna NA Bos'.

    Spark has no built-in XXH32, so this uses a Python UDF. Apply it to candidate list entries, not
    to vote rows.
    """
    parts = [coalesce(part, lit(MISSING_PART_PLACEHOLDER)) for part in NAME_PARTS]
    return arrow_udf(_xxh32, StringType())(concat_ws(" ", *parts))


def normalize_unicode(text: Column | str) -> Column:
    """Trim the text and apply Unicode NFC normalization. Empty strings become null."""
    return nullif(arrow_udf(_compose_unicode, StringType())(trim(text)), lit(""))


def normalize_for_matching(text: Column | str) -> Column:
    """Case-fold the text and strip accents, spaces and punctuation so spelling variants match."""
    return arrow_udf(_fold_to_letters, StringType())(text)


def _xxh32(texts: pa.Array) -> pa.Array:
    digests = [xxhash.xxh32_hexdigest(text.encode()) for text in texts.to_pylist()]
    return pa.array(digests, pa.string())


def _compose_unicode(texts: pa.Array) -> pa.Array:
    composed = [
        text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()
    ]
    return pa.array(composed, pa.string())


def _fold_to_letters(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    normalized = [
        "".join(
            filter(str.isalnum, unicodedata.normalize("NFKD", text.upper()).casefold())
        )
        or None
        for text in encoded.dictionary.to_pylist()
    ]
    return pa.array(normalized, pa.string()).take(encoded.indices)
