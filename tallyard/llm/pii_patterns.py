"""Regex-based detection of PII that is identifiable by format. All searches run in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

DIGIT_PATTERN = re.compile("[0-9]")
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span with offsets in code points. `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is
    dropped, and its substrings are not retried.
    """
    spans = list(_find_emails(text))
    if first_digit := DIGIT_PATTERN.search(text):
        detectors = (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_valid_card_number),
            ("phone", _PHONE_PATTERN, _is_valid_phone_number),
        )
        for kind, pattern, is_valid in detectors:
            matches = pattern.finditer(text, max(0, first_digit.start() - 1))
            spans += (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            cursor = domain.end()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card_number(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def _is_valid_phone_number(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
