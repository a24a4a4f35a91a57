"""Parsers for Visa's fixed-width settlement reports VSS-110 to VSS-140. Each file contains several reports.

Parsing a line requires context from the preceding lines: the current report, its header values
and the enclosing sections. This context is computed with window functions within each file
chunk, so decoding needs no join and no shuffle other than the one that distributes the chunks.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import literal, is_in
from tillbook.functions.parsing import (
    MONEY_TYPE,
    parse_named_month_date,
    parse_formatted_number,
)
from tillbook.functions.text import (
    cut,
    indent,
    last_value_for_label,
    printed_columns,
    squeeze,
    strip,
)
from tillbook.operators.columns import derive, derive_without_pushdown, project
from tillbook.sources.delimited import filter_valid_records
from tillbook.sources.deliveries import as_chunks, each_piece_once, split_into_lines
from tillbook.sources.inputs import Inputs

UPLOAD_FEED = "settlement_upload"
MAIL_FEED = "settlement_mail"
FEEDS = (UPLOAD_FEED, MAIL_FEED)
SUMMARY_REPORT = "VSS-110"

# Keywords on each report's column heading lines, in order of appearance.
HEADINGS = {
    "VSS-110": (
        ("CREDIT", "DEBIT", "TOTAL"),
        ("COUNT", "AMOUNT", "AMOUNT", "AMOUNT"),
    ),
    "VSS-120": (
        ("RATE", "COUNT", "CLEARING", "INTERCHANGE", "INTERCHANGE"),
        ("TABLE", "AMOUNT", "VALUE", "VALUE"),
        ("ID", "CREDITS", "DEBITS"),
    ),
    "VSS-130": (
        ("REIMBURSEMENT", "REIMBURSEMENT"),
        ("COUNT", "INTERCHANGE", "FEE", "FEE"),
        ("AMOUNT", "CREDITS", "DEBITS"),
    ),
    "VSS-140": (
        ("COUNT", "INTERCHANGE", "VISA CHARGES", "VISA CHARGES"),
        ("AMOUNT", "CREDITS", "DEBITS"),
    ),
}
REPORTS = tuple(HEADINGS)

# Start and end character positions (inclusive) of each fixed-width field.
SUMMARY_FIELDS = {
    "name": (1, 40),
    "item_count": (41, 51),
    "credit_amount": (52, 77),
    "debit_amount": (78, 103),
    "amount": (104, None),
}
DETAIL_FIELDS = {
    "name": (1, 50),
    "item_count": (51, 66),
    "amount": (67, 89),
    "credit_amount": (90, 110),
    "debit_amount": (111, None),
}
NUMBER_FIELDS = {
    "item_count": "bigint",
    "credit_amount": MONEY_TYPE,
    "debit_amount": MONEY_TYPE,
}

TEXT_HEADERS = (
    "reporting_for",
    "rollup_to",
    "funds_xfer_entity",
    "settlement_currency",
    "clearing_currency",
)
DATE_HEADERS = ("proc_date", "report_date")
HEADERS = (*TEXT_HEADERS, *DATE_HEADERS)
HIERARCHY_COLUMNS = tuple(f"hierarchy_{level}" for level in range(1, 11))
MAX_TITLE_LENGTH = 50

# No report is open after an end-of-report line with no other marker, so it is a safe chunk boundary.
_REPORT_END_PATTERN = (
    r"\n(?![^\n]*(?:REPORT ID:|CAUTION:))[^\n]*END OF [^\n]* REPORT[^\n]*\n"
)

_CHUNK_WINDOW = "PARTITION BY path, lines_before ORDER BY line_no"
_OVER_CHUNK_RUNNING = f"OVER ({_CHUNK_WINDOW} ROWS UNBOUNDED PRECEDING)"
_OVER_CHUNK_PRECEDING = (
    f"OVER ({_CHUNK_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_OVER_CHUNK_FULL = (
    f"OVER ({_CHUNK_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)
_REPORT_WINDOW = "PARTITION BY path, lines_before, report_line ORDER BY line_no"
_OVER_REPORT_RUNNING = f"OVER ({_REPORT_WINDOW} ROWS UNBOUNDED PRECEDING)"
_OVER_REPORT_FULL = (
    f"OVER ({_REPORT_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)


def report_pieces(deliveries: DataFrame) -> DataFrame:
    """Deduplicate settlement files, splitting large ones into chunks at report boundaries."""
    return each_piece_once(deliveries, _REPORT_END_PATTERN)


def _extract_report_lines(files_df: DataFrame) -> DataFrame:
    """Extract the lines of complete reports, each with its report's starting ``report_line`` and ``report_id``."""
    lines_df = split_into_lines(as_chunks(files_df), "path", "lines_before")
    flagged_df = derive(
        lines_df.filter(r"text RLIKE r'\S' AND NOT contains(text, 'CAUTION:')"),
        opens="contains(text, 'REPORT ID:')",
        closes="contains(text, 'END OF ') AND text LIKE '%END OF % REPORT%'",
    )
    # A line with only a start or an end marker sets the open/closed state. A line with both toggles it.
    flagged_df = derive(
        flagged_df, flips=f"count_if(opens AND closes) {_OVER_CHUNK_PRECEDING}"
    )
    base_state_expr = f"last(IF(opens != closes, int(opens) - flips, NULL), true) {_OVER_CHUNK_PRECEDING}"
    flagged_df = derive(
        flagged_df, was_open=f"pmod(coalesce({base_state_expr}, 0) + flips, 2) = 1"
    )
    is_report_start = "opens AND NOT was_open"
    report_lines_df = derive(
        flagged_df,
        report_line=f"max(IF({is_report_start}, line_no, NULL)) {_OVER_CHUNK_RUNNING}",
        report_id=rf"last(IF({is_report_start}, regexp_extract(text, r'REPORT ID:\s*(\S*)'), NULL), true) {_OVER_CHUNK_RUNNING}",
        last_end=f"max(IF(was_open AND closes, line_no, NULL)) {_OVER_CHUNK_FULL}",
    )
    return report_lines_df.filter("(was_open OR opens) AND line_no <= last_end")


def _is_heading() -> str:
    def contains_in_order(words: tuple[str, ...]) -> str:
        return f"(contains(text, {literal(words[-1])}) AND text LIKE {literal('%'.join(['', *words, '']))})"

    when_clauses = (
        f"WHEN {literal(report_id)} THEN {' OR '.join(map(contains_in_order, lines))}"
        for report_id, lines in HEADINGS.items()
    )
    return f"CASE report_id {' '.join(when_clauses)} END"


def tag_lines(files_df: DataFrame) -> DataFrame:
    """Tag each line of a complete report as header, footer, heading, section, empty or record."""
    tagged_df = derive_without_pushdown(
        _extract_report_lines(files_df),
        tag=f"""CASE
            WHEN contains(text, ':') THEN 'header'
            WHEN closes THEN 'footer'
            WHEN {_is_heading()} THEN 'heading'
            WHEN length({strip("text")}) <= {MAX_TITLE_LENGTH} THEN 'section'
            WHEN contains(text, 'NO DATA FOR THIS REPORT') THEN 'empty'
            ELSE 'record'
        END""",
    )
    position_columns = ("path", "lines_before", "line_no", "report_line", "report_id")
    return project(
        tagged_df, *position_columns, indent=indent("text"), tag="tag", text="text"
    )


def with_headers(lines_df: DataFrame) -> DataFrame:
    """Add the report's header values to each tagged line, keeping the last value for duplicate keys."""
    fields_expr = printed_columns(r"regexp_replace(text, r':\s+', ':')")
    pairs_expr = f"""transform(filter({fields_expr}, piece -> contains(piece, ':')), piece -> struct(
        replace(lower(substring_index(piece, ':', 1)), ' ', '_') AS label,
        substring(piece, instr(piece, ':') + 1) AS value
    ))"""
    with_pairs_df = derive(lines_df, _pairs=f"IF(tag = 'header', {pairs_expr}, NULL)")
    with_headers_df = derive(
        with_pairs_df,
        **{
            key: f"last({last_value_for_label('_pairs', key)}, true) {_OVER_REPORT_FULL}"
            for key in HEADERS
        },
    )
    return derive(
        with_headers_df.drop("_pairs"),
        **{key: parse_named_month_date(key) for key in DATE_HEADERS},
    )


def with_hierarchy(lines_df: DataFrame) -> DataFrame:
    """Add the titles of each tagged line's enclosing sections, outermost first, based on indentation.

    The outermost section is the least indented one so far, with ties broken by the latest line.
    The next level is the least indented section after that, and so on. Each level is therefore a
    running maximum over a struct whose first field resets it whenever the parent section changes.
    """
    input_columns = lines_df.columns
    hierarchy_df = project(
        lines_df,
        *input_columns,
        _title=f"IF(tag = 'section', {squeeze('text')}, NULL)",
        _since="report_line",
    )
    candidate_expr = "IF(tag = 'section' AND line_no > _since, struct(-indent AS outdent, line_no, _title), NULL)"
    open_section_expr = f"(max(struct(_since, {candidate_expr} AS section)) {_OVER_REPORT_RUNNING}).section AS _open"
    for depth, level_column in enumerate(HIERARCHY_COLUMNS):
        hierarchy_df = project(
            hierarchy_df.selectExpr("*", open_section_expr),
            *input_columns,
            *HIERARCHY_COLUMNS[:depth],
            "_title",
            **{level_column: "IF(-_open.outdent < indent, _open._title, '')"},
            _since="coalesce(_open.line_no, _since)",
        )
    return hierarchy_df.drop("_title", "_since")


def decode_records(files_df: DataFrame) -> DataFrame:
    """Parse the four supported report types into one row per record, with headers, section titles and fields.

    ``fault`` is 'number' if a non-blank numeric field cannot be parsed, e.g. an overflow printed as asterisks.
    """
    lines_df = tag_lines(files_df).filter(
        f"{is_in('report_id', REPORTS)} AND tag IN ('header', 'section', 'record')"
    )
    records_df = with_headers(with_hierarchy(lines_df)).filter("tag = 'record'")
    is_summary = f"report_id = {literal(SUMMARY_REPORT)}"
    raw_field_exprs = {
        f"_{name}": f"IF({is_summary}, {cut('text', *SUMMARY_FIELDS[name])}, {cut('text', *DETAIL_FIELDS[name])})"
        for name in DETAIL_FIELDS
    }
    number_exprs = {
        name: parse_formatted_number(f"_{name}", data_type)
        for name, data_type in NUMBER_FIELDS.items()
    }
    has_invalid_number = " OR ".join(
        f"(trim(_{name}) != '' AND {name} IS NULL)" for name in NUMBER_FIELDS
    )
    return project(
        derive_without_pushdown(derive(records_df, **raw_field_exprs), **number_exprs),
        "path",
        "line_no",
        "report_id",
        *HEADERS,
        *HIERARCHY_COLUMNS,
        *NUMBER_FIELDS,
        name=squeeze("_name"),
        amount=squeeze("_amount"),
        fault=f"IF({has_invalid_number}, 'number', NULL)",
    )


def build_report_table(records_df: DataFrame, report_id: str) -> DataFrame:
    """Return the valid decoded records for one report type, projected to that report's columns."""
    valid_df = filter_valid_records(records_df).filter(
        f"report_id = {literal(report_id)}"
    )
    if report_id == SUMMARY_REPORT:
        header_columns = [key for key in HEADERS if key != "clearing_currency"]
        return project(
            valid_df,
            "path",
            "line_no",
            *header_columns,
            *HIERARCHY_COLUMNS,
            "name",
            *NUMBER_FIELDS,
            total_amount="amount",
        )
    return project(
        valid_df,
        "path",
        "line_no",
        "report_id",
        *HEADERS,
        *HIERARCHY_COLUMNS,
        *DETAIL_FIELDS,
    )


def _read_tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_lines(report_pieces(Inputs(spark, data_dir).deliveries(*FEEDS)))


def settlement_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification of each settlement report line, for debugging parsing issues."""
    return _read_tagged_lines(spark, data_dir).drop("lines_before", "text")


def settlement_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the settlement reports, including empty ones, with the party, currencies and dates from their headers."""
    lines_df = with_headers(
        _read_tagged_lines(spark, data_dir).filter("tag = 'header'")
    )
    return project(
        lines_df.filter("line_no = report_line"),
        "path",
        "report_line",
        "report_id",
        *HEADERS,
    )


def settlement_record_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles of up to ten enclosing sections for each settlement record."""
    lines_df = with_hierarchy(
        _read_tagged_lines(spark, data_dir).filter("tag IN ('section', 'record')")
    )
    return project(
        lines_df.filter("tag = 'record'"), "path", "line_no", *HIERARCHY_COLUMNS
    )
