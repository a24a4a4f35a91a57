"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

# (kind, start, end), with offsets in code points and end exclusive.
Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_NUMERIC = re.compile(r"[+0-9][+ ().0-9-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of each email address.

    Scanning backwards from each @ takes linear time, whereas a single regex would retry at every letter of a long word.
    """
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        at_index, end = domain.span()
        start = search_start + len(
            text[search_start:at_index].rstrip(_LOCAL_PART_CHARS)
        )
        is_address = start < at_index < end - 1
        if is_address:
            yield start, end
        search_start = end if is_address else at_index + 1


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(text: str) -> bool:
    values = [int(character) for character in reversed(text) if character in digits]
    luhn_sum = sum(values[::2]) + sum(
        sum(divmod(2 * value, 10)) for value in values[1::2]
    )
    return 14 <= len(values) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= sum(character in digits for character in text) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation. Different kinds may overlap."""
    spans = [("email", *span) for span in _find_emails(text)]
    for run in _NUMERIC.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text, *run.span())
                if is_valid(match[0])
            ]
    return spans
