"""Parsers for Mastercard's plain-text reject emails (report IP857010-AA), one page per rejected clearing message.

Each page has three blocks: headers, errors and the message's field values. ``extract_page_lines``
assigns each line to a page and block, and the three output tables are parsed from its result.
"""

from pyspark.sql import DataFrame

from tillbook.functions.literals import literal
from tillbook.functions.parsing import (
    MONEY_TYPE,
    parse,
    parse_formatted_number,
    parse_slashed_date,
)
from tillbook.functions.text import last_value_for_label, printed_columns, strip
from tillbook.operators.columns import derive, project, summarise
from tillbook.sources.deliveries import split_into_lines

FEED = "reject_mail"
PAGE_START = "1IP857010-AA"

# The email system's warning and the cover sheet precede the first rejected message.
LEADING_PAGES = 2

# Maps each header column to its label in the report.
HEADERS = {
    "run_date": "RUN DATE",
    "page": "PAGE",
    "file_id": "FILE ID",
    "processing_mode": "PROCESSING MODE",
    "message_number": "SOURCE MESSAGE #",
    "source_amount": "SOURCE AMOUNT",
    "function_code": "MTI-FUNCTION CODE",
    "source_currency": "SOURCE CURRENCY",
}

_IS_ERROR_HEADING = "(startswith(text, ' ERROR') OR startswith(text, ' CODE'))"
_IS_DETAILS_HEADING = "startswith(text, ' MESSAGE DETAILS')"
_MESSAGE_KEYS = ("report_line", "file_id", "message_number")

_FILE_WINDOW = "PARTITION BY path ORDER BY line_no"
_PAGE_WINDOW = "PARTITION BY path, report_line ORDER BY line_no"
_RUNNING_FRAME = "ROWS UNBOUNDED PRECEDING"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def extract_page_lines(files_df: DataFrame) -> DataFrame:
    """Extract the lines of each rejected message's page, with their ``block`` and page headers."""
    lines_df = split_into_lines(files_df, "path").filter(r"text RLIKE r'\S'")
    lines_df = derive(
        lines_df,
        starts=f"startswith(text, {literal(PAGE_START)}) OR row_number() OVER ({_FILE_WINDOW}) = 1",
    )
    page_lines_df = derive(
        lines_df,
        report_line=f"max(IF(starts, line_no, NULL)) OVER ({_FILE_WINDOW} {_RUNNING_FRAME})",
        page_no=f"count_if(starts) OVER ({_FILE_WINDOW} {_RUNNING_FRAME})",
        pages=f"count_if(starts) OVER ({_FILE_WINDOW} {_FULL_FRAME})",
    ).filter(f"page_no > {LEADING_PAGES} AND page_no < pages")

    def build_first_line_expr(condition: str) -> str:
        return (
            f"min(IF({condition}, line_no, NULL)) OVER ({_PAGE_WINDOW} {_FULL_FRAME})"
        )

    with_bounds_df = derive(
        page_lines_df,
        errors_at=build_first_line_expr(_IS_ERROR_HEADING),
        details_at=build_first_line_expr(_IS_DETAILS_HEADING),
    )
    with_blocks_df = derive(
        with_bounds_df,
        block=f"""CASE
            WHEN line_no > details_at THEN 'details'
            WHEN line_no = details_at OR {_IS_ERROR_HEADING} THEN 'heading'
            WHEN line_no > errors_at THEN 'errors'
            ELSE 'header'
        END""",
    )
    fields_expr = printed_columns(r"regexp_replace(text, r':\s+', ': ')")
    pairs_expr = f"""transform(filter({fields_expr}, piece -> contains(piece, ': ')), piece -> struct(
        substring_index(piece, ': ', 1) AS label,
        substring(piece, instr(piece, ': ') + 2) AS value
    ))"""
    with_pairs_df = derive(
        with_blocks_df.filter("block != 'heading'"),
        pairs=f"IF(block = 'header', {pairs_expr}, NULL)",
    )
    header_exprs = {
        name: f"last({last_value_for_label('pairs', label)}, true) OVER ({_PAGE_WINDOW} {_FULL_FRAME})"
        for name, label in HEADERS.items()
    }
    return project(
        with_pairs_df, "path", "line_no", "report_line", "block", "text", **header_exprs
    )


def parse_rejected_messages(lines_df: DataFrame) -> DataFrame:
    """Parse ``extract_page_lines`` output into one row per rejected message. Missing or malformed headers are null."""
    return derive(
        project(
            lines_df.filter("line_no = report_line"), "path", "report_line", *HEADERS
        ),
        run_date=parse_slashed_date("run_date"),
        page=parse("page", "int"),
        source_amount=parse_formatted_number("source_amount", MONEY_TYPE),
    )


def parse_message_errors(lines_df: DataFrame) -> DataFrame:
    """Parse ``extract_page_lines`` output into one row per error.

    An error's first line has four columns. Subsequent lines continue its description until the next error.
    """
    split_df = derive(
        lines_df.filter("block = 'errors'"), pieces=printed_columns("text")
    )
    is_error_start = "size(pieces) = 4"
    error_lines_df = project(
        split_df,
        "path",
        *_MESSAGE_KEYS,
        position="line_no",
        line_no=f"max(IF({is_error_start}, line_no, NULL)) OVER ({_PAGE_WINDOW} {_RUNNING_FRAME})",
        error_code=f"IF({is_error_start}, pieces[0], NULL)",
        words=f"IF({is_error_start}, pieces[1], {strip('text')})",
        element_id=f"IF({is_error_start}, pieces[3], NULL)",
    )
    return summarise(
        error_lines_df.filter("line_no IS NOT NULL"),
        ["path", "line_no", *_MESSAGE_KEYS],
        error_code="max(error_code)",
        description="listagg(words, ' ') WITHIN GROUP (ORDER BY position)",
        element_id="max(element_id)",
    )


def parse_message_details(lines_df: DataFrame) -> DataFrame:
    """Parse ``extract_page_lines`` output into one row per reported field of a rejected message."""
    return project(
        derive(lines_df.filter("block = 'details'"), pieces=printed_columns("text")),
        "path",
        "line_no",
        *_MESSAGE_KEYS,
        detail_key="pieces[0]",
        detail_value="IF(size(pieces) = 2, pieces[1], '')",
    )
