"""Normalise XML into an equivalent plain form that `from_xml` parses correctly.

`from_xml` splits text at comments, treats namespace prefixes as part of the name, matches names
case-insensitively and does not support declared entities. Malformed input stays malformed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    array_union,
    arrays_zip,
    col,
    concat,
    concat_ws,
    flatten,
    isnotnull,
    length,
    lit,
    locate,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    when,
    zip_with,
)

_SECTION_PATTERN = (
    r"(?s)<(?=[!?])(?:!\[CDATA\[(.*?)\]\]>|!--(?:[^-]++|-(?!-))*+-->"
    r"|\?(?!(?i:xml)[\s?])[\w:.-]++(?:\s.*?)??\?>)"
)
_QUOTED_PATTERN = """(?:"[^"]*+"|'[^']*+')"""
_DOCTYPE_PATTERN = rf"""<!DOCTYPE(?:[^>\["']++|{_QUOTED_PATTERN})*+(?:\[(?:[^\]"']++|{_QUOTED_PATTERN})*+\]\s*+)?>"""
_PROLOG_PATTERN = rf"\A\x{{FEFF}}?(?:<\?xml\s[^>]*\?>)?(?:\s*+{_DOCTYPE_PATTERN})?"
_ENTITY_PATTERN = rf"<!ENTITY\s+([^\s%]+)\s+({_QUOTED_PATTERN})\s*>"
_PREFIX_PATTERN = r"[^\s<>/:=]++"
_NAMESPACE_BINDING_PATTERN = rf"""xmlns(?::({_PREFIX_PATTERN}))?\s*=\s*["']([^"']*)"""

# Entity expansion limits: nesting depth, and output size (growth factor plus a byte allowance).
_MAX_ENTITY_DEPTH = 4
_ENTITY_GROWTH, _ENTITY_ALLOWANCE = 10, 2**20


def with_plain_text(files_df: DataFrame, source_col: str = "content") -> DataFrame:
    """Add `text`: the XML in `source_col` reduced to plain form.

    Strips the prolog, comments and processing instructions, and inlines CDATA and internal entities.
    """
    content, text = col(source_col), col("text")
    has_sections = content.contains("<!") | (locate("<?", content, 3) > 0)
    resolved = when(has_sections, _resolve_sections(content))
    expanded = when(text.contains("<!ENTITY"), _expand_entities(text))
    return (
        files_df.withColumn("text", resolved.otherwise(content))
        .withColumn("text", expanded.otherwise(text))
        .withColumn("text", regexp_replace(text, _PROLOG_PATTERN, ""))
    )


def normalise_element_names(
    files_df: DataFrame,
    element_names: Sequence[str],
    anchors: Sequence[str],
    namespace: str,
) -> DataFrame:
    """Rewrite the tags in `text` so that exactly the intended elements match `element_names`.

    Prefixes are stripped if bound to `namespace` or to the namespace of an element in `anchors`.
    All other elements, and attributes that differ from `Id` only in case, are renamed.
    """
    text = col("text")
    name_pattern = rf"(?:{'|'.join(element_names)})[\s/>]"
    prefixes, uris = (
        regexp_extract_all(text, lit(_NAMESPACE_BINDING_PATTERN), group)
        for group in (1, 2)
    )
    bindings = arrays_zip(prefixes.alias("prefix"), uris.alias("uri"))
    anchor_prefixes = array(
        *[
            regexp_extract(text, rf"<(?:({_PREFIX_PATTERN}):)?{anchor}[\s/>]", 1)
            for anchor in anchors
        ]
    )
    anchor_bindings = F.filter(
        "bindings", lambda binding: array_contains("anchors", binding["prefix"])
    )
    target_uris = array_append(anchor_bindings["uri"], namespace)
    target_prefixes = F.filter(
        "bindings", lambda binding: array_contains(target_uris, binding["uri"])
    )["prefix"]
    prefix_alternatives = array_join(array_union("anchors", target_prefixes), r"\E|\Q")
    prefixed_tag_pattern = concat(
        lit(r"<(/?)(?!:)(?:\Q"), prefix_alternatives, lit(r"\E):")
    )

    has_prefixes = text.rlike(f":{name_pattern}")
    unprefixed = when(
        isnotnull("anchors"), regexp_replace(text, prefixed_tag_pattern, "<$1")
    )
    unknown_tags_renamed = regexp_replace(
        text, rf"(</?)(?!{name_pattern})([A-Za-z_])", "$1$2$2"
    )
    id_variant_pattern = rf"[iI][dD](?<!Id)(?<=\s..)(?=\s*=\s*{_QUOTED_PATTERN}[^<>]*>)"
    return (
        files_df.withColumn("anchors", when(has_prefixes, anchor_prefixes))
        .withColumn("bindings", when(isnotnull("anchors"), array_distinct(bindings)))
        .withColumn("text", unprefixed.otherwise(text))
        .withColumn("text", unknown_tags_renamed)
        .withColumn("text", regexp_replace(text, id_variant_pattern, "$0$0"))
        .drop("anchors", "bindings")
    )


def _resolve_sections(text: Column) -> Column:
    """Drop comments and processing instructions, and convert CDATA to escaped text."""

    def append_escaped_cdata(segment: Column, cdata: Column) -> Column:
        interrupts_markup = substring_index(segment, ">", -1).rlike(r"<|&[^;]*\z")
        for char, entity in (
            ("&", "&amp;"),
            ("<", "&lt;"),
            (">", "&gt;"),
            ("]", "&#93;"),
        ):
            cdata = replace(cdata, lit(char), lit(entity))
        return concat_ws("", segment, when(interrupts_markup, "<").otherwise(cdata))

    segments = split(text, _SECTION_PATTERN)
    cdata_blocks = regexp_extract_all(text, lit(_SECTION_PATTERN), 1)
    return array_join(zip_with(segments, cdata_blocks, append_escaped_cdata), "")


def _expand_entities(text: Column) -> Column:
    """Expand the DOCTYPE's internal entities, skipping any over the size limit to bound memory use."""
    doctype = regexp_extract(text, _PROLOG_PATTERN, 0)
    names, values = (
        regexp_extract_all(doctype, lit(_ENTITY_PATTERN), group) for group in (1, 2)
    )
    entities = arrays_zip(names.alias("name"), values.alias("value"))
    max_bytes = _ENTITY_GROWTH * octet_length(text).cast("bigint") + _ENTITY_ALLOWANCE

    def expand_entity(acc: Column, entity: Column) -> Column:
        reference = concat(lit("&"), entity["name"], lit(";"))
        value = substring(entity["value"], 2, length(entity["value"]) - 2)
        non_reference_bytes = octet_length(replace(acc, reference))
        n_references = (octet_length(acc) - non_reference_bytes) / octet_length(
            reference
        )
        is_within_limit = (
            non_reference_bytes + n_references * octet_length(value) <= max_bytes
        )
        return when(is_within_limit, replace(acc, reference, value)).otherwise(acc)

    return aggregate(
        flatten(array_repeat(entities, _MAX_ENTITY_DEPTH)), text, expand_entity
    )
