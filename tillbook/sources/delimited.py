"""Parser for CSV text with a declared schema: a header line, then one record per line."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillbook.functions.literals import literal, quoted
from tillbook.functions.parsing import parse
from tillbook.operators.columns import derive_without_pushdown, project
from tillbook.sources.deliveries import split_into_lines

Layout = Mapping[str, str]


def decode_records(
    files: DataFrame, layout: Layout, *passthrough_columns: str
) -> DataFrame:
    """Parse each record into its file's ``passthrough_columns``, ``line_no``, the typed fields and ``fault``.

    Empty fields and the string NULL become null. ``fault`` is null for a valid record, 'cells' for
    the wrong number of fields, and 'value' if a typed field cannot be parsed. Skipping the header
    also skips any byte order mark.
    """
    string_schema = ", ".join(
        f"{quoted(name)} string" for name in [*layout, "_malformed"]
    )
    options = """map('escape', '"', 'columnNameOfCorruptRecord', '_malformed')"""
    lines = split_into_lines(files, *passthrough_columns).filter("line_no > 1")
    parsed = derive_without_pushdown(
        lines, _cells=f"from_csv(text, {literal(string_schema)}, {options})"
    )

    raw_fields = {name: f"_cells.{quoted(name)}" for name in layout}
    has_value = {name: f"{raw_fields[name]} NOT IN ('', 'NULL')" for name in layout}
    field_exprs = {
        name: f"IF({has_value[name]}, {parse(raw_fields[name], layout[name])}, NULL)"
        for name in layout
    }
    has_parse_error = " OR ".join(
        f"({has_value[name]} AND {quoted(name)} IS NULL)" for name in layout
    )
    fault = f"CASE WHEN text = '' OR _cells._malformed IS NOT NULL THEN 'cells' WHEN {has_parse_error} THEN 'value' END"
    return project(
        derive_without_pushdown(parsed, **field_exprs),
        *passthrough_columns,
        "line_no",
        *layout,
        fault=fault,
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that parsed without errors."""
    return records.filter("fault IS NULL").drop("fault")


def get_parse_errors(records: DataFrame, *detail_columns: str) -> DataFrame:
    """Return the location and error type of each invalid record, without its content."""
    return project(
        records.filter("fault IS NOT NULL"), "path", "line_no", "fault", *detail_columns
    )
