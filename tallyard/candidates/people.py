"""Entity resolution for candidates across the lists of multiple elections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    equal_null,
    isnotnull,
    isnull,
    lit,
    md5,
    regexp_replace,
    when,
)

from tallyard.functions.names import (
    NAME_PARTS,
    full_name,
    person_id,
    normalize_for_matching,
)
from tallyard.operators.joins import with_group_aggregates
from tallyard.scratch import materialize

# Optional overview columns that help disambiguate candidates with the same name.
MATCH_ATTRIBUTE_HEADERS = {"Voorletters": "initials", "Woonplaats": "residence"}

_MATCH_ATTRIBUTES = ("gender", "initials", "residence")


def assign_name_ids(entries_df: DataFrame) -> DataFrame:
    """Assign an id to each exact spelling of a name, and count its entries and files."""
    return (
        entries_df.filter(isnotnull("first_name"))
        .groupBy(*NAME_PARTS)
        .agg(count("*").alias("n_entries"), count_distinct("path").alias("n_files"))
        .select(*NAME_PARTS, person_id().alias("candidate_id"), "n_entries", "n_files")
    )


def link_people(overview_df: DataFrame) -> DataFrame:
    """Assign each candidate record a `person_key` that is consistent across files.

    Records match when their name, gender, initials and residence are equal, ignoring case, accents,
    spacing and punctuation. A missing gender, initials or residence is imputed from the other
    records in the group if they agree on it. If they conflict, the record could belong to more than
    one person, so it gets a separate key and is flagged `is_ambiguous`. A candidate who has moved
    is indistinguishable from another person with the same name, and gets a second key.

    Each step is an aggregation and a join back, so common names need no pairwise comparisons.
    """
    columns = ["path", "party", *NAME_PARTS, *_MATCH_ATTRIBUTES]
    cleaned_residence = regexp_replace("residence", r"\([^)]*\)\s*\z", "")
    records_df = materialize(
        overview_df.filter(isnotnull("first_name"))
        .select(*columns)
        .distinct()
        .withColumns(
            {
                "identity": coalesce(normalize_for_matching(full_name()), full_name()),
                "plain_gender": normalize_for_matching("gender"),
                "plain_initials": normalize_for_matching("initials"),
                "plain_residence": normalize_for_matching(cleaned_residence),
                "is_ambiguous": lit(False),
            }
        ),
        "appearances",
    )
    for attribute in _MATCH_ATTRIBUTES:
        records_df = materialize(
            _split_identities_by(records_df, f"plain_{attribute}"), "appearances"
        )
    linked_df = with_group_aggregates(
        records_df, ["identity"], n_files=count_distinct("path")
    )
    return linked_df.select(
        *columns, md5("identity").alias("person_key"), "is_ambiguous", "n_files"
    )


def _split_identities_by(df: DataFrame, attribute_col: str) -> DataFrame:
    """Append an attribute to the `identity` key, imputing nulls where the group has one value."""
    is_consistent = equal_null("least", "most")
    imputed_value = coalesce(attribute_col, when(is_consistent, col("least")), lit("?"))
    return (
        with_group_aggregates(
            df, ["identity"], least=F.min(attribute_col), most=F.max(attribute_col)
        )
        .withColumn(
            "is_ambiguous",
            col("is_ambiguous") | (isnull(attribute_col) & ~is_consistent),
        )
        .withColumn("identity", concat_ws("|", "identity", imputed_value))
        .drop("least", "most", attribute_col)
    )
