"""SQL expressions for extracting and cleaning strings."""

from tillbook.functions.literals import literal

WHITESPACE = " \t\n\v\f\r"


def matches(text: str, pattern: str) -> str:
    """Build a predicate that is true if the entire string matches the regex."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def cut(text: str, start: int, end: int | None = None) -> str:
    """Extract the substring from ``start`` to ``end`` (1-based, inclusive), by default to the end of the string."""
    return (
        f"substring({text}, {start})"
        if end is None
        else f"substring({text}, {start}, {end - start + 1})"
    )


def strip(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def squeeze(text: str) -> str:
    """Trim the string and collapse consecutive whitespace into a single space."""
    return rf"trim(regexp_replace({text}, r'\s+', ' '))"


def indent(text: str) -> str:
    """Count the leading whitespace characters of a non-blank line."""
    return rf"(regexp_instr({text}, r'\S') - 1)"


def printed_columns(line: str) -> str:
    """Split a report line into fields delimited by two or more whitespace characters."""
    return rf"split({strip(line)}, r'\s{{2,}}')"


def last_value_for_label(pairs: str, label: str) -> str:
    """Look up the last value for ``label`` in an array of (label, value) structs, or null if absent."""
    return f"try_element_at(filter({pairs}, pair -> pair.label = {literal(label)}), -1).value"


def join_with_commas(*fields: str) -> str:
    """Join trimmed fields with commas, collapsing repeated commas. Return null if any field is null."""
    joined = " || ',' || ".join(f"trim({field})" for field in fields)
    return f"regexp_replace({joined}, ',+', ',')"


def masked_card_number(number: str) -> str:
    """Mask a card number as its six-digit issuer prefix (BIN) followed by ten asterisks."""
    return f"concat(left({number}, 6), '**********')"
