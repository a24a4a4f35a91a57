"""Parser for Mastercard's fixed-width clearing files (report IP755120-AA)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import literal
from tillbook.functions.parsing import parse_compact_date, parse_compact_time
from tillbook.functions.text import masked_card_number, matches, strip
from tillbook.operators.columns import (
    derive,
    derive_without_pushdown,
    project,
    summarise,
)
from tillbook.sources.delimited import filter_valid_records
from tillbook.sources.deliveries import as_chunks, each_piece_once, split_into_lines
from tillbook.sources.inputs import Inputs

FEED = "clearing"
RECORDS_TABLE = "clearing_records"
DETAILS_TABLE = "clearing_details"
REPORT_ID = "IP755120-AA"
RECORD_LENGTH = 671
HAS_VALID_FILE_NAME = matches(
    "substring_index(path, '/', -1)", rf"(?s){REPORT_ID}.*\.txt"
)

# Record layout: maps each field to (start, end, field type). Positions are 1-based and inclusive.
LAYOUT = {
    "distribution_ica": (2, 12, "code"),
    "masked_pan": (17, 35, "card_number"),
    "processing_code": (36, 41, "int"),
    "amount": (42, 53, "bigint"),
    "local_time": (74, 85, "time"),
    "function_code": (98, 100, "int"),
    "mcc": (105, 108, "code"),
    "arn": (121, 143, "code"),
    "terminal_id": (153, 160, "padded"),
    "acceptor_name": (176, 258, "padded"),
    "acceptor_country": (272, 274, "code"),
    "clearing_product": (275, 277, "code"),
    "fee_code": (315, 316, "int"),
    "currency_code": (319, 321, "int"),
    "fee": (322, 333, "bigint"),
    "extended_indicator": (353, 354, "int"),
    "extended_fee": (358, 375, "bigint"),
    "rate_designator": (414, 415, "code"),
    "business_date": (416, 421, "date"),
    "settlement_date": (493, 498, "date"),
    "transaction_currency_code": (501, 503, "int"),
    "trace_id": (527, 541, "code"),
}

# Remaining fields, stored only in the details table. Text is kept as is, with padding trimmed.
OTHER_FIELDS = {
    "message_type": (13, 16),
    "reconciliation_amount": (54, 65),
    "reconciliation_rate": (66, 73),
    "point_of_service_code": (86, 97),
    "reason_code": (101, 104),
    "original_amount": (109, 120),
    "approval_code": (144, 149),
    "service_code": (150, 152),
    "acceptor_id": (161, 175),
    "acceptor_post_code": (259, 268),
    "acceptor_region": (269, 271),
    "licensed_product": (278, 280),
    "terminal_type": (281, 283),
    "reversal_indicator": (284, 284),
    "security_level": (285, 287),
    "file_id": (288, 312),
    "fee_type": (313, 314),
    "fee_settlement_indicator": (317, 318),
    "fee_reconciliation_currency": (334, 336),
    "fee_reconciliation_amount": (337, 348),
    "extended_fee_type": (349, 350),
    "extended_fee_code": (351, 352),
    "extended_fee_currency": (355, 357),
    "extended_reconciliation_currency": (376, 378),
    "extended_reconciliation_fee": (379, 396),
    "currency_exponents": (397, 400),
    "original_currency": (401, 403),
    "card_programme": (404, 406),
    "business_service_type": (407, 407),
    "business_service_id": (408, 413),
    "business_cycle": (422, 423),
    "acceptor_class_override": (424, 424),
    "product_class_override": (425, 427),
    "corporate_incentive": (428, 428),
    "special_conditions": (429, 429),
    "assigned_id_override": (430, 430),
    "account_category": (431, 431),
    "rate_indicator": (432, 432),
    "wallet_incentive": (433, 433),
    "transfer_agent_id": (434, 444),
    "transfer_agent_account": (445, 472),
    "settlement_service_level": (473, 473),
    "settlement_service_id": (474, 483),
    "exchange_rate_class": (484, 484),
    "reconciliation_date": (485, 490),
    "reconciliation_cycle": (491, 492),
    "settlement_cycle": (499, 500),
    "reconciliation_currency": (504, 506),
    "additional_amount": (507, 526),
    "receiving_member": (542, 552),
    "sending_member": (553, 563),
    "free_text": (564, 663),
    "wallet_override": (664, 664),
    "conversion_rate": (665, 670),
    "conversion_indicator": (671, 671),
}
# These fields are set to null if parsing fails, so that both tables contain the same records.
_TYPED_FIELDS = {
    "reconciliation_amount": "optional_bigint",
    "fee_reconciliation_amount": "optional_bigint",
    "reconciliation_date": "optional_date",
}
FULL_LAYOUT = LAYOUT | {
    name: (*positions, _TYPED_FIELDS.get(name, "free"))
    for name, positions in OTHER_FIELDS.items()
}

# Minimum card number length.
_CARD_DIGITS = 12

# Values of fee_code.
SALE_FEE = 19
REFUND_FEE = 29

# Maps each field type to (regex for the first character, regex for the remaining characters, parser).
_FIELD_TYPES = {
    "code": (".", ".", lambda text: text),
    "padded": (".", ".", lambda text: f"trim({text})"),
    "free": (".", ".", lambda text: f"trim({text})"),
    "card_number": (".", ".", masked_card_number),
    "int": (r"[-\d]", r"\d", lambda text: f"try_cast({text} AS int)"),
    "bigint": (r"[-\d]", r"\d", lambda text: f"try_cast({text} AS bigint)"),
    "date": (r"\d", r"\d", parse_compact_date),
    "time": (r"\d", r"\d", parse_compact_time),
    "optional_bigint": (".", ".", lambda text: f"try_cast({text} AS bigint)"),
    "optional_date": (".", ".", parse_compact_date),
}

Layout = Mapping[str, tuple[int, int, str]]


def _extract_fields(record: str, layout: Layout) -> str:
    """Build SQL that splits a record into an array of raw fields, or one element if it doesn't match the layout.

    A single regex validates and splits the whole record. Calling substring per field would rescan
    the line from the start each time, which is several times slower.
    """
    ordered_fields = sorted(layout, key=layout.get)
    pattern, position = r"(?s)\A", 1
    for start, end, field_type in map(layout.get, ordered_fields):
        head_regex, tail_regex, _ = _FIELD_TYPES[field_type]
        pattern += f".{{{start - position}}}({head_regex}{tail_regex}{{{end - start}}})"
        position = end + 1
    pattern += rf".{{{RECORD_LENGTH + 1 - position}}}\z"
    replacement = "\n".join(f"${ordered_fields.index(name) + 1}" for name in layout)
    return rf"split(regexp_replace({record}, {literal(pattern)}, {literal(replacement)}), '\n')"


def _mask_card_number(card_number: str, text: str) -> str:
    """Build SQL that masks the card number in ``text``, in case the sender repeated it there."""
    masked = f"replace({text}, {card_number}, {masked_card_number(card_number)})"
    return f"IF(length({card_number}) >= {_CARD_DIGITS}, {masked}, {text})"


def decode_lines(files: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Parse lines into ``path``, ``line_no``, fields, ``fault`` and ``line_length``, skipping headers and trailers.

    ``fault`` is null for a valid record, otherwise 'length' or 'field'. A file with an invalid name
    yields a single row with line 0 and fault 'name'. All fields of invalid rows are null, because
    a misaligned line could leak the card number into any of them.
    """
    chunks = derive(as_chunks(files), well_named=HAS_VALID_FILE_NAME).filter(
        "well_named OR lines_before = 0"
    )
    sanitised = derive(chunks, content=r"IF(well_named, content, '\n')")
    lines = split_into_lines(sanitised, "path", "well_named").filter(
        f"NOT contains(text, {literal(REPORT_ID)})"
    )
    extracted = derive_without_pushdown(
        derive(lines, record=strip("text")), cells=_extract_fields("record", layout)
    )
    field_exprs = {
        name: _FIELD_TYPES[field_type][2](f"get(cells, {i})")
        for i, (name, (_, _, field_type)) in enumerate(layout.items())
    }
    card_number = f"trim(get(cells, {list(layout).index('masked_pan')}))"
    text_widths = {
        name: end - start + 1
        for name, (start, end, field_type) in layout.items()
        if field_type == "free"
    }
    field_exprs |= {
        name: _mask_card_number(card_number, field_exprs[name])
        for name, width in text_widths.items()
        if width >= _CARD_DIGITS
    }
    datetime_exprs = {
        name: field_exprs[name]
        for name, (_, _, field_type) in layout.items()
        if field_type in ("date", "time")
    }
    validated = derive_without_pushdown(
        derive(extracted, **datetime_exprs),
        fault=f"""CASE
            WHEN NOT well_named THEN 'name'
            WHEN size(cells) = 1 THEN IF(length(record) = {RECORD_LENGTH}, 'field', 'length')
            WHEN {" OR ".join(f"{name} IS NULL" for name in datetime_exprs)} THEN 'field'
        END""",
    )
    return project(
        derive(
            validated,
            **{
                name: f"IF(fault IS NULL, {name}, NULL)"
                for name in ("cells", *datetime_exprs)
            },
        ),
        "path",
        line_no="IF(well_named, line_no, 0)",
        **{
            name: name if name in datetime_exprs else expr
            for name, expr in field_exprs.items()
        },
        fault="fault",
        line_length="IF(fault != 'name', length(record), NULL)",
    )


def clearing_records(inputs: Inputs, layout: Layout = LAYOUT) -> DataFrame:
    """Read masked clearing records from the warehouse if stored for this layout, otherwise parse the landed files."""
    stored = inputs.stored(RECORDS_TABLE if layout == LAYOUT else DETAILS_TABLE)
    if stored is not None:
        return project(stored, "path", "line_no", *layout)
    return filter_valid_records(
        decode_lines(each_piece_once(inputs.deliveries(FEED)), layout)
    ).drop("line_length")


def build_file_inventory(records: DataFrame) -> DataFrame:
    """Return the settlement date range and record count for each file."""
    return summarise(
        records,
        ["path"],
        min_date="min(settlement_date)",
        max_date="max(settlement_date)",
        record_count="count(*)",
    )


def clearing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clearing files that contain records, to help identify missing settlement dates."""
    return build_file_inventory(clearing_records(Inputs(spark, data_dir)))


def clearing_record_details(
    spark: SparkSession, data_dir: str, arn: str | None = None, path: str | None = None
) -> DataFrame:
    """List clearing records with all fields, optionally filtered by payment ARN and file path."""
    predicates = [
        f"{name} = {literal(value)}"
        for name, value in (("arn", arn), ("path", path))
        if value is not None
    ]
    return clearing_records(Inputs(spark, data_dir), FULL_LAYOUT).filter(
        " AND ".join(predicates) or "true"
    )
