"""Strict parsers for typed values. Each returns null for malformed input.

A plain cast is too lenient for financial files: it accepts '2024' as a date and rounds '1.239'
to two decimal places. Input is therefore validated against a regex before it is cast.
"""

from tillbook.functions.literals import literal, translate
from tillbook.functions.text import cut, matches

MONEY_TYPE = "decimal(18,2)"

_TYPE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    MONEY_TYPE: r"-?\d+(\.\d{1,2})?",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
    "boolean": r"(?i:0|1|true|false)",
}

_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


def _cast_if_matches(text: str, pattern: str, normalised: str, data_type: str) -> str:
    return f"IF({matches(text, pattern)}, try_cast({normalised} AS {data_type}), NULL)"


def parse(text: str, data_type: str) -> str:
    """Parse values such as -12, -12.50, 2024-01-31, 2024-01-31 09:30:00, 1 or TRUE as ``data_type``."""
    return (
        text
        if data_type == "string"
        else _cast_if_matches(text, _TYPE_PATTERNS[data_type], text, data_type)
    )


def parse_formatted_number(text: str, data_type: str) -> str:
    """Parse a space-padded number with commas as thousands separators."""
    return parse(f"replace(trim({text}), ',')", data_type)


def parse_digits(text: str) -> str:
    """Parse a digits-only string as a bigint. Leading zeros are allowed."""
    return _cast_if_matches(text, r"\d+", text, "bigint")


def _parse_digit_pairs(text: str, prefixes: tuple[str, ...], data_type: str) -> str:
    parts = (
        f"{literal(prefix)}, {cut(text, 2 * n + 1, 2 * n + 2)}"
        for n, prefix in enumerate(prefixes)
    )
    return _cast_if_matches(
        text, rf"\d{{{2 * len(prefixes)}}}", f"concat({', '.join(parts)})", data_type
    )


def parse_compact_date(text: str) -> str:
    """Parse a ``yyMMdd`` date, e.g. 240131 as 2024-01-31."""
    return _parse_digit_pairs(text, ("20", "-", "-"), "date")


def parse_compact_time(text: str) -> str:
    """Parse a ``yyMMddHHmmss`` timestamp, e.g. 240131093000 as 2024-01-31 09:30:00."""
    return _parse_digit_pairs(text, ("20", "-", "-", " ", ":", ":"), "timestamp_ntz")


def parse_slashed_date(text: str) -> str:
    """Parse a ``yyyy/MM/dd`` date, e.g. 2024/01/31."""
    return _cast_if_matches(
        text, r"\d{4}/\d\d/\d\d", f"replace({text}, '/', '-')", "date"
    )


def parse_named_month_date(text: str) -> str:
    """Parse a ``ddMMMyy`` date, e.g. 31JAN24, ignoring case."""
    month = translate(
        f"upper({cut(text, 3, 5)})",
        {name: str(n) for n, name in enumerate(_MONTHS, start=1)},
    )
    normalised = (
        f"concat('20', {cut(text, 6, 7)}, '-', {month}, '-', {cut(text, 1, 2)})"
    )
    return _cast_if_matches(text, r"\d\d[A-Za-z]{3}\d\d", normalised, "date")
