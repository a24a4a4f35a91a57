"""Helpers for rendering Python values and column names as SQL."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime


def literal(value: str | int | date | datetime | None) -> str:
    """Render a value as a SQL literal. Datetimes become ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Spark applies ${name} variable substitution even inside string literals, so escape that dollar sign too.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", r"\u0024{")
            + "'"
        )
    return str(value)


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain spaces, dots or other special characters."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, options: Iterable) -> str:
    """Build an ``IN`` predicate that matches ``value`` exactly against ``options``."""
    return f"{value} IN ({', '.join(map(literal, options))})"


def is_in_ignore_case(text: str, options: Iterable[str]) -> str:
    """Build a case-insensitive ``IN`` predicate. Whitespace is still significant."""
    return is_in(f"lower({text})", (option.lower() for option in options))


def classify(
    value: str, categories: Mapping[str, Iterable], default: str | None = None
) -> str:
    """Build a ``CASE`` expression that returns the first category containing ``value``, or ``default``."""
    branches = " ".join(
        f"WHEN {is_in(value, members)} THEN {literal(name)}"
        for name, members in categories.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def translate(value: str, mapping: Mapping) -> str:
    """Build a ``CASE`` expression that looks up ``value`` in ``mapping``. Unmapped values become null."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {branches} END"
