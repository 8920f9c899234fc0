"""Parse Election Markup Language (EML) count files into stations, party lists and vote rows.

Within a station the `Selection` elements are flat: a party header, its candidates, the next
header, and so on. Only their order links a candidate to a party, so the array is split into party
lists before it is exploded. Parsing needs no shuffle and runs entirely in the JVM.

Candidates are encoded as `position:votes` strings, with unparseable numbers omitted.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    forall,
    from_xml,
    get,
    inline,
    is_valid_utf8,
    isnull,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tallyard.functions.text import empty_to_null, extract_first_match, parse_integer
from tallyard.scratch import materialize
from tallyard.sources.folders import is_top_level_file
from tallyard.sources.xml_text import normalise_element_names, with_plain_text

COUNT_FILE_SUFFIX = ".eml.xml"

# Matches the standard form of the municipality id, so it can be extracted without XML parsing.
DECLARED_ID_PATTERN = r'AuthorityIdentifier Id="(\d+)"'

# An element's direct text. This is an array because child elements split it into fragments.
_TEXT_FIELD = "_VALUE: array<string>"
_HEADER_FIELDS = (
    f"AffiliationIdentifier: struct<_Id: string, RegisteredName: struct<{_TEXT_FIELD}>>, "
    "FoldedHeader: string, FoldedRun: string"
)
_CANDIDATE_FIELDS = f"Candidate: struct<CandidateIdentifier: struct<_Id: string>>, ValidVotes: struct<{_TEXT_FIELD}>,"
_TOTALS_FIELD = f"TotalVotes: struct<Selection: array<struct<{_CANDIDATE_FIELDS} {_HEADER_FIELDS}>>>,"

# from_xml validates neither the root element's name nor trailing content. Parsing inside a wrapper
# element exposes both: unexpected roots end up in xs_any and stray text in _VALUE.
_FILE_SCHEMA = """
    EML array<struct<
        ManagingAuthority: struct<AuthorityIdentifier: struct<_Id: string, {text}>>,
        Count: struct<Election: struct<Contests: struct<Contest: array<struct<
            ContestIdentifier: struct<_Id: string, ContestName: struct<{text}>>,
            {totals}
            ReportingUnitVotes: array<struct<
                ReportingUnitIdentifier: struct<_Id: string, {text}>,
                Selection: array<struct<{candidate} {header}>>,
                Cast: struct<{text}>,
                TotalCounted: struct<{text}>,
                RejectedVotes: array<struct<_ReasonCode: string, {text}>>>>>>>>>>>,
    xs_any string, _VALUE string, _corrupt_record string"""

_EML_NAMESPACE = "urn:oasis:names:tc:evs:schema:eml"
# Element names used in the schema, with the frequent ones first.
_ELEMENT_NAMES = list(
    dict.fromkeys(re.findall(r"\b[A-Z]\w+", _TOTALS_FIELD + _FILE_SCHEMA))
)

_DOCUMENTS_PER_ROW_GROUP = 256

# These two selection types make up most of a file, and from_xml's cost scales with element count,
# so each header and its candidates are folded into one selection. Other forms are left unchanged.
_STANDARD_CANDIDATE_PATTERN = (
    r'<Selection>\s*+<Candidate>\s*+<CandidateIdentifier Id="(\d++)"/>\s*+</Candidate>\s*+'
    r"<ValidVotes>(\d++)</ValidVotes>\s*+</Selection>\s*+"
)
_STANDARD_HEADER_PATTERN = (
    r'<Selection>\s*+<AffiliationIdentifier Id="(\d++)">\s*+'
    r"<RegisteredName>([^<]*+)</RegisteredName>\s*+</AffiliationIdentifier>\s*+"
    r"<ValidVotes>(\d++)</ValidVotes>\s*+</Selection>"
    r"(?:\s*+<Selection>(<FoldedRun>[^<]*+</FoldedRun>)</Selection>)?"
)
_FOLDED_LIST_REPLACEMENT = (
    "<Selection><FoldedHeader>$1:$3:$2</FoldedHeader>$4</Selection>"
)
_RUN_START = "<Selection><FoldedRun>"
_RUN_END = "</FoldedRun></Selection>"
_FOLDED_TAG_COLLISION_PATTERN = r"</?(?:[^\s<>/:=]++:)?Folded"


def is_count_file() -> Column:
    """Return whether `path` refers to a count file."""
    return is_top_level_file(COUNT_FILE_SUFFIX)


def extract_declared_municipality_id(content: Column | str) -> Column:
    """Extract the municipality id from the raw text. This also works on malformed files."""
    return extract_first_match(content, DECLARED_ID_PATTERN)


def extract_unambiguous_municipality_id(content: Column | str) -> Column:
    """Extract the declared id, or null if it is ambiguous (e.g. a comment contains another).

    For a valid document a non-null result is its id, so jobs can use it to skip files unparsed.
    """
    match_count = regexp_count(content, lit(r"AuthorityIdentifier\s"))
    return when(match_count == 1, extract_declared_municipality_id(content))


def parse_documents(
    files_df: DataFrame, votes: bool = True, totals: bool = False
) -> DataFrame:
    """Parse `content`, replacing it with the document's municipality and `stations`.

    `n_rows` is the number of vote rows. `reason` is the first validation error, or null if valid.
    Spark does not apply schema pruning to from_xml, so use `votes` and `totals` to specify whether
    the per-selection votes and the municipality totals are needed.
    """
    schema = _FILE_SCHEMA.format(
        text=_TEXT_FIELD,
        header=_HEADER_FIELDS,
        candidate=_CANDIDATE_FIELDS if votes else "",
        totals=_TOTALS_FIELD if totals else "",
    )
    passthrough_cols = [column for column in files_df.columns if column != "content"]
    parsed_df = _with_normalised_xml(files_df).select(
        *passthrough_cols,
        (col("content") != "").alias("has_text"),
        is_valid_utf8("content").alias("is_utf8"),
        # Filters cannot be pushed below a generator, so each file is parsed only once.
        inline(array(from_xml("xml", schema, {"ignoreSurroundingSpaces": "false"}))),
    )
    document = get("EML", 0)
    authority = document["ManagingAuthority"]["AuthorityIdentifier"]
    gemeente_id = trim_to_null(authority["_Id"])
    contests = document["Count"]["Election"]["Contests"]["Contest"]
    sections = {
        "stations": _flatten_non_null(transform(contests, _stations_with_region))
    }
    if totals:
        sections["totals"] = _flatten_non_null(contests["TotalVotes"]["Selection"])

    stations = col("stations")
    has_single_root = (size("EML") == 1) & isnull("xs_any") & isnull("_VALUE")
    starts_with_header = forall(
        stations, lambda station: is_party_header(get(station["Selection"], 0))
    )
    validation_rules = {
        "the file is empty": col("has_text"),
        "the text is not UTF-8": col("is_utf8"),
        "the XML is not well-formed": isnull("_corrupt_record"),
        "the file is not one EML document": has_single_root,
        "there is no municipality id of digits": gemeente_id.rlike(r"\A[0-9]+\z"),
        "there are no stations": size(stations) > 0,
        "a station does not start with a party header": starts_with_header,
    }
    errors = [
        when(~is_valid.eqNullSafe(True), reason)
        for reason, is_valid in validation_rules.items()
    ]
    return parsed_df.withColumns(sections).select(
        *passthrough_cols,
        gemeente_id.alias("gemeente_id"),
        extract_text(authority).alias("gemeente"),
        *sections,
        _array_sum(flatten(stations["Selection"]), _count_candidates).alias("n_rows"),
        coalesce(*errors).alias("reason"),
    )


def materialize_documents(documents_df: DataFrame) -> DataFrame:
    """Materialize parsed documents for jobs that select among them before flattening."""
    return materialize(documents_df, "documents", _DOCUMENTS_PER_ROW_GROUP)


def parse_valid_documents(
    files_df: DataFrame, votes: bool = True, totals: bool = False
) -> DataFrame:
    """Parse the count files and return the valid documents, including recounts and duplicates."""
    return parse_documents(files_df.filter(is_count_file()), votes, totals).filter(
        isnull("reason")
    )


def explode_stations(documents_df: DataFrame) -> DataFrame:
    """Return one row per `station`, with its position in the document, region, id and label."""
    identifier = col("station.ReportingUnitIdentifier")
    region = col("station.region")
    return (
        documents_df.select("*", posexplode("stations").alias("station_nr", "station"))
        .drop("stations", "totals")
        .withColumns(
            {
                "station_nr": col("station_nr") + 1,
                "kieskring_id": trim_to_null(region["_Id"]),
                "kieskring": extract_text(region["ContestName"]),
                "bureau_id": trim_to_null(identifier["_Id"]),
                "bureau": extract_text(identifier),
            }
        )
    )


def explode_party_lists(documents_df: DataFrame) -> DataFrame:
    """Return one row per station and party header. See `split_party_lists` for the columns."""
    party_lists = split_party_lists(col("station.Selection"))
    return (
        explode_stations(documents_df).select("*", inline(party_lists)).drop("station")
    )


def explode_votes(documents_df: DataFrame) -> DataFrame:
    """Return one row per candidate selection, with its position in the source file."""
    candidates_df = explode_party_lists(documents_df).select(
        "*", posexplode("candidates").alias("offset", "candidate")
    )
    return candidates_df.select(
        "path",
        "station_nr",
        (col("selection_nr") + col("offset") + 1).alias("selection_nr"),
        "gemeente_id",
        "gemeente",
        "kieskring_id",
        "kieskring",
        "bureau_id",
        "bureau",
        "party_id",
        "party",
        _parse_position(col("candidate")).alias("candidate_nr"),
        _parse_votes(col("candidate")).alias("votes"),
    )


def trim_to_null(value: Column) -> Column:
    """Trim surrounding whitespace, returning null if the result is empty."""
    return empty_to_null(btrim(value, lit(" \t\r\n")))


def extract_text(element: Column) -> Column:
    """Return the trimmed text of a parsed element, excluding the text of its children."""
    return trim_to_null(array_join(element["_VALUE"], ""))


def is_party_header(selection: Column) -> Column:
    """Return whether a selection is the header that starts a party list."""
    return (
        selection["FoldedHeader"].isNotNull()
        | selection["AffiliationIdentifier"].isNotNull()
    )


def split_party_lists(selections: Column) -> Column:
    """Split selections at each header into one struct per party list.

    Each struct holds the header's position (`selection_nr`), `party_id`, `party` and `stated`
    subtotal, plus the `candidates` up to the next header.
    """
    header_positions = _true_positions(transform(selections, is_party_header))
    list_bounds = arrays_zip(
        header_positions.alias("start"),
        F.slice(
            array_append(header_positions, size(selections) + 1), 2, size(selections)
        ).alias("end"),
        _true_positions(flatten(transform(selections, _unfolded_header_flags))).alias(
            "selection_nr"
        ),
    )

    def build_party_list(bounds: Column) -> Column:
        header = element_at(selections, bounds["start"])
        folded_fields = split(header["FoldedHeader"], ":", 3)
        affiliation = header["AffiliationIdentifier"]
        party_name = coalesce(
            trim_to_null(get(folded_fields, 2)),
            extract_text(affiliation["RegisteredName"]),
        )
        stated_total = coalesce(
            get(folded_fields, 1), extract_text(header["ValidVotes"])
        )
        list_selections = F.slice(
            selections, bounds["start"], bounds["end"] - bounds["start"]
        )
        return struct(
            bounds["selection_nr"].alias("selection_nr"),
            parse_integer(coalesce(get(folded_fields, 0), affiliation["_Id"])).alias(
                "party_id"
            ),
            party_name.alias("party"),
            parse_integer(stated_total).alias("stated"),
            _extract_candidates(list_selections).alias("candidates"),
        )

    return transform(list_bounds, build_party_list)


def extract_candidate_selections(stations: Column) -> Column:
    """Return the candidates from all of a document's stations as one array."""
    return _extract_candidates(flatten(stations["Selection"]))


def sum_candidate_votes(candidates: Column) -> Column:
    """Sum the candidates' votes, treating non-integer values as zero."""
    return _array_sum(
        candidates, lambda candidate: coalesce(_parse_votes(candidate), lit(0))
    )


def _extract_candidates(selections: Column) -> Column:
    """Extract the candidates from an array of folded or unfolded selections, preserving order."""

    def encode_run(selection: Column) -> Column:
        position = selection["Candidate"]["CandidateIdentifier"]["_Id"]
        position, votes = map(
            parse_integer, (position, extract_text(selection["ValidVotes"]))
        )
        encoded_candidate = concat_ws(
            "", position.cast("string"), lit(":"), votes.cast("string")
        )
        return coalesce(
            selection["FoldedRun"], when(~is_party_header(selection), encoded_candidate)
        )

    runs = array_compact(transform(selections, encode_run))
    return flatten(transform(runs, lambda run: split(run, " ")))


def _count_candidates(selection: Column) -> Column:
    n_folded = array_size(split(selection["FoldedRun"], " "))
    return coalesce(n_folded, (~is_party_header(selection)).cast("int"))


def _unfolded_header_flags(selection: Column) -> Column:
    """Return an `is_party_header` flag for each original selection that this one represents."""
    header_flags = array_repeat(lit(True), is_party_header(selection).cast("int"))
    return concat(header_flags, array_repeat(lit(False), _count_candidates(selection)))


def _true_positions(flags: Column) -> Column:
    return array_compact(transform(flags, lambda flag, index: when(flag, index + 1)))


def _array_sum(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(
        items, lit(0).cast("bigint"), lambda acc, item: acc + value_fn(item)
    )


def _parse_position(candidate: Column) -> Column:
    return parse_integer(substring_index(candidate, ":", 1))


def _parse_votes(candidate: Column) -> Column:
    return parse_integer(substring_index(candidate, ":", -1))


def _stations_with_region(contest: Column) -> Column:
    region = contest["ContestIdentifier"]
    return transform(
        contest["ReportingUnitVotes"],
        lambda station: station.withField("region", region),
    )


def _flatten_non_null(arrays: Column) -> Column:
    return flatten(array_compact(arrays))


def _fold_candidate_runs(text: Column) -> Column:
    unmerged_runs = regexp_replace(
        text, _STANDARD_CANDIDATE_PATTERN, f"{_RUN_START}$1:$2{_RUN_END}"
    )
    return replace(unmerged_runs, lit(_RUN_END + _RUN_START), lit(" "))


def _with_folded_text(files_df: DataFrame) -> DataFrame:
    """Add the plain `text`, with standard selections folded and colliding `Folded*` tags renamed.

    Candidates are folded first so that later passes scan far less text. Files with CDATA or
    entities may contain quoted markup, so their folding is deferred until after `with_plain_text`.
    """
    content, text = col("content"), col("text")
    renamed = when(
        content.contains("Folded"),
        regexp_replace(content, _FOLDED_TAG_COLLISION_PATTERN, "$0_"),
    )
    defer_folding = col("must_wait")
    prefolded_df = (
        files_df.withColumn(
            "must_wait", content.contains("[CDATA[") | content.contains("!ENTITY")
        )
        .withColumn("text", renamed.otherwise(content))
        .withColumn(
            "text", when(defer_folding, text).otherwise(_fold_candidate_runs(text))
        )
    )
    folded_runs = when(defer_folding, _fold_candidate_runs(text)).otherwise(text)
    folded_lists = regexp_replace(
        folded_runs, _STANDARD_HEADER_PATTERN, _FOLDED_LIST_REPLACEMENT
    )
    return (
        with_plain_text(prefolded_df, "text")
        .withColumn("text", folded_lists)
        .drop("must_wait")
    )


def _with_normalised_xml(files_df: DataFrame) -> DataFrame:
    """Add `xml`: the content normalised for from_xml and wrapped in a single root element."""
    folded_df = _with_folded_text(files_df)
    normalised_df = normalise_element_names(
        folded_df, _ELEMENT_NAMES, ("EML", "Count"), _EML_NAMESPACE
    )
    wrapped_xml = concat(lit("<delivered-file>"), "text", lit("</delivered-file>"))
    return normalised_df.withColumn("xml", wrapped_xml)
