"""Builders for card scheme file contents. All names and numbers, including the card number, are synthetic."""

from tillbook.sources.clearing import FULL_LAYOUT, RECORD_LENGTH

CARD_NUMBER = "9900071234567890"

_DEFAULTS = {
    "masked_pan": CARD_NUMBER,
    "local_time": "240310023000",
    "business_date": "240311",
    "settlement_date": "240312",
    "fee_code": 19,
    "currency_code": 701,
    "transaction_currency_code": 701,
}


def make_clearing_line(**fields: str | int) -> str:
    """Build a fixed-width clearing record from the defaults and ``fields``, zero-filling all other positions."""
    characters = ["0"] * RECORD_LENGTH
    for name, value in (_DEFAULTS | fields).items():
        start, end, _ = FULL_LAYOUT[name]
        width = end - start + 1
        characters[start - 1 : end] = (
            f"{value:0{width}d}" if isinstance(value, int) else value.ljust(width)
        )
    return "".join(characters)


def make_summary_record(
    name: str,
    count: str = "1",
    credit: str = "2.00",
    debit: str = "",
    total: str = "2.00CR",
) -> str:
    return f"{name:<40}{count:>11}{credit:>26}{debit:>26}{total:>26}"


def make_detail_record(
    name: str,
    count: str = "1",
    amount: str = "9.00DB",
    credit: str = "2.00",
    debit: str = "",
) -> str:
    return f"{name:<50}{count:>16}{amount:>23}{credit:>21}{debit:>21}"


def make_settlement_report(report_id: str, *lines: str) -> str:
    return "\n".join(
        [
            f"REPORT ID:  {report_id}      PAGE:  1",
            *lines,
            f"   ***  END OF {report_id} REPORT  ***",
            "",
        ]
    )


def reject_mail(*pages: list[str]) -> str:
    lines = ["CAUTION: outside mail", "", "1IP857010-AA   COVER"]
    for page in pages:
        lines += ["1IP857010-AA   REJECTS    RUN DATE:  2024/01/31", *page, ""]
    return "\n".join([*lines, "1IP857010-AA   CLOSING", " ERROR  NONE", " 1  2  3  4"])
