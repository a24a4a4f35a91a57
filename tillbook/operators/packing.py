"""Pack multiple string columns into one to reduce shuffle size in joins and aggregations.

Each string in a shuffled row has its own offset, length and padding. For codes and short names, this
overhead exceeds the data and compresses poorly. Packing is lossless: two rows have the same packed value
if and only if all their strings are equal, including nulls, so the packed column can be used as a grouping key.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tillbook.functions.literals import quoted
from tillbook.operators.columns import derive, project, summarise

PACKED = "_texts"

_SEPARATOR = "chr(31)"
_ESCAPE = "chr(27)"
_ESCAPED_SEPARATOR, _ESCAPED_ESCAPE, _NULL = (
    f"concat({_ESCAPE}, '{marker}')" for marker in "sen"
)


def _escape_string(expression: str) -> str:
    escaped = f"replace(replace({expression}, {_ESCAPE}, {_ESCAPED_ESCAPE}), {_SEPARATOR}, {_ESCAPED_SEPARATOR})"
    return f"coalesce({escaped}, {_NULL})"


def _unpack_string_at(position: int) -> str:
    # Unlike split, substring_index preserves bytes that aren't valid UTF-8.
    field_expr = f"nullif(substring_index(substring_index({PACKED}, {_SEPARATOR}, {position}), {_SEPARATOR}, -1), {_NULL})"
    return f"replace(replace({field_expr}, {_ESCAPED_SEPARATOR}, {_SEPARATOR}), {_ESCAPED_ESCAPE}, {_ESCAPE})"


def get_string_columns(rows: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that are string columns of ``rows``."""
    dtypes = dict(rows.dtypes)
    return [name for name in columns if dtypes.get(name) == "string"]


def pack_strings(rows: DataFrame, string_columns: Sequence[str]) -> DataFrame:
    """Replace ``string_columns`` with the single delimited column ``PACKED``."""
    escaped = ", ".join(_escape_string(quoted(name)) for name in string_columns)
    return derive(
        rows, **{PACKED: f"concat_ws({_SEPARATOR}, {escaped or 'NULL'})"}
    ).drop(*string_columns)


def unpack_strings(rows: DataFrame, string_columns: Sequence[str]) -> DataFrame:
    """Reverse ``pack_strings``, given the same ``string_columns`` in the same order."""
    return derive(
        rows,
        **{
            name: _unpack_string_at(position)
            for position, name in enumerate(string_columns, start=1)
        },
    ).drop(PACKED)


def summarise_prepacked(
    rows: DataFrame, keys: Sequence[str], /, **measures: str
) -> DataFrame:
    """Aggregate packed rows by ``keys`` and the ``PACKED`` column, which stays packed for downstream joins.

    The packed column comes last: exact sums compress much better when no variable-length field precedes them.
    """
    return project(
        summarise(rows, [*keys, PACKED], **measures), *measures, *keys, PACKED
    )


def summarise_packed(
    rows: DataFrame, keys: Sequence[str], /, **measures: str
) -> DataFrame:
    """Like ``summarise``, but pack the string keys for the shuffle. Measures must not reference those keys."""
    string_columns = get_string_columns(rows, keys)
    aggregated_df = summarise_prepacked(
        pack_strings(rows, string_columns),
        [key for key in keys if key not in string_columns],
        **measures,
    )
    return project(unpack_strings(aggregated_df, string_columns), *keys, *measures)


def distinct_packed(rows: DataFrame) -> DataFrame:
    """Like ``distinct``, but pack the string columns for the shuffle."""
    string_columns = get_string_columns(rows, rows.columns)
    return project(
        unpack_strings(pack_strings(rows, string_columns).distinct(), string_columns),
        *rows.columns,
    )
