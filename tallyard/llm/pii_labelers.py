"""Candidate PII span extraction and the labeling functions (labelers) that vote on candidates.

A labeler returns 1 (PII), -1 (not PII) or 0 (abstain). Regex labelers check a candidate's format,
gazetteer labelers look up its words, and context labelers check the surrounding text.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from tallyard.llm.pii_patterns import DIGIT_PATTERN, Span

CONTEXT_CHARACTERS = 40

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    """Alice Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David
    Elizabeth Emily Emma Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer
    Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria
    María Marie Mary Michael Michel Monika Nathalie Olivia Patricia Paul Pedro Peter Petra
    Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William
    Wolfgang""".split()
)
SURNAMES = frozenset(
    """Anderson Becker Bernard Brown Clark Davis Dubois Dupont Durand Fernández Fischer García
    Garcia Gómez González Harris Hoffmann Jackson Johnson Jones Laurent Lee Lefebvre Leroy López
    Martin Martínez Meyer Miller Moore Moreau Müller Pérez Petit Rodríguez Sánchez Schmidt
    Schneider Schulz Smith Taylor Thompson Wagner Walker Weber White Williams Wilson""".split()
)
# Words indicating that a capitalised phrase names a place or an organisation.
INSTITUTION_WORDS = frozenset(
    """Airport Avenue Award Bank Bridge Center Centre Church City College Company Corporation
    County Foundation Hall Hospital Hotel Inc Institute Island Lake Library Ltd Museum Park Prize
    River Road School Square Station Street Theatre University""".split()
)

_WORD = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_STREET = "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way)"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Sr|Sra|Señor|Señora"

_NAME_PATTERN = re.compile(
    rf"(?=[A-ZÀ-Þ])\b(?!(?:{_TITLES}|Dear)\b){_WORD}(?:[ -]{_WORD}){{1,3}}\b"
)
_MASKED_EMAIL_PATTERN = re.compile(
    rf"\b[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,5}}"
)
_NUMERIC_PATTERNS = {
    "address": re.compile(rf"\b[0-9]{{1,5}} (?:{_WORD} ){{1,3}}{_STREET}\b"),
    "birth_date": re.compile(
        r"\b(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b", re.ASCII
    ),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "ipv6": re.compile(
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    "local_phone": re.compile(
        r"(?<![\w.+-])\(?\d{3,5}\)?[ .-]\d{3,4}[ .-]\d{4}\b", re.ASCII
    ),
    "national_id": re.compile(r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", re.ASCII),
}
# Numeric kinds need a digit, so only search from just before a line's first digit to its end.
_FROM_FIRST_DIGIT_PATTERN = re.compile("[0-9].*")
_MAX_CHARS_BEFORE_DIGIT = 40

ADDED_KINDS = tuple(sorted(["masked_email", "name", *_NUMERIC_PATTERNS]))


class Candidate(NamedTuple):
    """A candidate span with its text and surrounding context."""

    span: Span
    text: str
    before: str
    after: str


Labeler = Callable[[Candidate], int]


def candidates(text: str) -> Iterator[Candidate]:
    """Yield a candidate for each regex match of one of the `ADDED_KINDS`."""
    matches = [("name", match) for match in _NAME_PATTERN.finditer(text)]
    if "[at]" in text or "(at)" in text:
        matches += (
            ("masked_email", match) for match in _MASKED_EMAIL_PATTERN.finditer(text)
        )
    search_end = 0
    for line in _FROM_FIRST_DIGIT_PATTERN.finditer(text):
        start, search_end = (
            max(search_end, line.start() - _MAX_CHARS_BEFORE_DIGIT),
            line.end(),
        )
        for kind, pattern in _NUMERIC_PATTERNS.items():
            matches += (
                (kind, match) for match in pattern.finditer(text, start, search_end)
            )
    for kind, match in matches:
        start, end = match.span()
        if kind == "name":
            start += _find_first_given_name(match[0])
        before = text[max(0, start - CONTEXT_CHARACTERS) : start]
        after = text[end : end + CONTEXT_CHARACTERS]
        yield Candidate(Span(kind, start, end), text[start:end], before, after)


def votes(candidate: Candidate) -> list[int]:
    """Return each labeler's vote on the candidate, in `LABELERS` order."""
    return [labeler(candidate) for labeler in LABELERS.values()]


def shape(candidate: Candidate) -> list[str]:
    """Return the shape features that the span classifier uses alongside the votes.

    There are at most a few hundred distinct combinations.
    """
    previous_char = candidate.before.rstrip(" ")[-1:]
    return [
        f"words={min(4, len(candidate.text.split()))}",
        f"digits={min(3, len(DIGIT_PATTERN.findall(candidate.text)) // 5)}",
        (
            "after_colon"
            if previous_char == ":"
            else "mid_sentence" if previous_char.isalnum() else "at_start"
        ),
    ]


def _find_first_given_name(phrase: str) -> int:
    """Return the offset of the first known given name before the last word, or 0 if none.

    This keeps the capitalised first word of a sentence out of the name span.
    """
    given_names = (word for word in phrase.split()[:-1] if word in GIVEN_NAMES)
    return phrase.index(next(given_names, ""))


def _label_checksum(candidate: Candidate) -> int:
    if candidate.span.kind != "iban":
        return 0
    iban = candidate.text.replace(" ", "")
    number = int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4]))
    return 1 if number % 97 == 1 else -1


def _label_routable_ip(candidate: Candidate) -> int:
    if candidate.span.kind != "ipv6":
        return 0
    try:
        return -1 if ipaddress.IPv6Address(candidate.text).is_reserved else 1
    except ValueError:
        return -1


def _label_known_name(candidate: Candidate) -> int:
    words = candidate.text.split()
    return int(words[0] in GIVEN_NAMES and INSTITUTION_WORDS.isdisjoint(words))


def _label_known_surname(candidate: Candidate) -> int:
    return int(candidate.text.split()[-1] in SURNAMES)


def _label_institution(candidate: Candidate) -> int:
    is_name = candidate.span.kind == "name"
    return -int(is_name and not INSTITUTION_WORDS.isdisjoint(candidate.text.split()))


def _make_regex_labeler(vote: int, field: str, **patterns: str) -> Labeler:
    """Build a labeler that returns `vote` if the candidate's `field` matches its kind's pattern."""
    compiled = {
        kind: re.compile(pattern, re.IGNORECASE) for kind, pattern in patterns.items()
    }

    def labeler(candidate: Candidate) -> int:
        pattern = compiled.get(candidate.span.kind)
        return vote if pattern and pattern.search(getattr(candidate, field)) else 0

    return labeler


_REFERENCE_PATTERN = r"\b(order|invoice|serial|isbn|sku|part|version|ticket|released?|updated)\b[^,;\n]*$"

LABELERS: dict[str, Labeler] = {
    "regex_strict_form": _make_regex_labeler(
        1,
        "text",
        address=r"^[1-9]\d{0,3} .*(street|avenue|road|lane|boulevard)$",
        local_phone=r"^(\([2-9]\d\d\) |[2-9]\d\d-)\d{3}-\d{4}$",
        masked_email=r"\W[a-z]{2,6}$",
        national_id=r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}$",
    ),
    "regex_placeholder": _make_regex_labeler(
        -1,
        "text",
        local_phone=r"^\D*(\d)(\D*\1)+$",
        name=r"\b(\w+) \1\b",
        national_id=r"^(\d)(\D*\1)+$",
    ),
    "regex_checksum": _label_checksum,
    "regex_routable": _label_routable_ip,
    "gazetteer_given_name": _label_known_name,
    "gazetteer_surname": _label_known_surname,
    "gazetteer_institution": _label_institution,
    "context_cue_before": _make_regex_labeler(
        1,
        "before",
        address=r"\b(address|lives?|living|resides?|ship to|adresse|dirección)\b",
        birth_date=r"\b(born|birth(day)?|dob|geboren|née?|nacid[oa])\b[^,;\d]*$",
        iban=r"\b(iban|account|konto|compte|cuenta)\b",
        ipv6=r"\b(ip|ipv6|client|host)\b",
        local_phone=r"\b(call|phone|tel|mobile|fax|telefon|téléphone|teléfono)\b",
        masked_email=r"\b(e-?mail|mail|contact|write|reach)\b",
        name=rf"\b((?-i:{_TITLES})\.?|dear|name is|name:|heiße|m'appelle|me llamo) $",
        national_id=r"\b(ssn|social security|tax id|national id)\b",
    ),
    "context_cue_after": _make_regex_labeler(
        1,
        "after",
        address=r"^,? (apt|apartment|flat|suite)\b",
        name=r"^(,? (was born|aged \d|lives (at|in)\b)| <[\w.+-]+@)",
    ),
    "context_reference_number": _make_regex_labeler(
        -1,
        "before",
        **dict.fromkeys(_NUMERIC_PATTERNS.keys() - {"address"}, _REFERENCE_PATTERN),
    ),
}
