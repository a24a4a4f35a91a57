"""Schemas and readers for CSV spreadsheets from the card schemes, finance and the onboarding service."""

from pyspark.sql import DataFrame

from tillbook.functions.parsing import MONEY_TYPE
from tillbook.sources.delimited import Layout, decode_records, filter_valid_records
from tillbook.sources.deliveries import each_file_once
from tillbook.sources.inputs import Inputs

IS_SHEET = "endswith(path, '.csv')"

ONBOARDING_PHASES = (
    "quotation",
    "initiated",
    "awaiting_documents",
    "awaiting_signature",
    "underwriting",
    "additional_information",
    "underwriting_documents",
    "closed",
)

SHEETS: dict[str, Layout] = {
    "visa_fees": {
        "invoice_date": "date",
        "invoice_account": "string",
        "entity_id": "string",
        "mapping": "string",
        "billing_line": "string",
        "billing_currency": "string",
        "current_or_previous": "string",
        "total": MONEY_TYPE,
        "tax": MONEY_TYPE,
    },
    "mastercard_fees": {
        "billing_cycle_date": "date",
        "invoice_number": "string",
        "activity_ica": "string",
        "event_id": "string",
        "currency": "string",
        "collection_method": "string",
        "total_charge": MONEY_TYPE,
        "vat_charge": MONEY_TYPE,
    },
    "adjustments": {
        "period": "date",
        "type": "string",
        "bid": "bigint",
        "comment": "string",
        "revenue": MONEY_TYPE,
        "cos": MONEY_TYPE,
    },
    "non_sale_fees": {
        "year": "int",
        "month": "int",
        "merchant_id": "bigint",
        "scheme_amount_fee_percent": MONEY_TYPE,
        "fee_fixed": MONEY_TYPE,
    },
    "onboarding": {
        "application_id": "string",
        "business_name": "string",
        "channel": "string",
        "score": "int",
        "average_delivery_days": "int",
        **dict.fromkeys(ONBOARDING_PHASES, "timestamp_ntz"),
    },
}


def decode_sheets(files_df: DataFrame, feed: str) -> DataFrame:
    """Parse all records in a feed's files, valid or invalid, with their ``path`` and ``line_no``."""
    return decode_records(files_df, SHEETS[feed], "path")


def read_sheet_files(inputs: Inputs, feed: str) -> DataFrame:
    """Read a feed's CSV files, deduplicated by path. Upload artefacts have other extensions and are ignored."""
    return each_file_once(inputs.deliveries(feed).filter(IS_SHEET))


def read_sheet_records(inputs: Inputs, feed: str) -> DataFrame:
    """Read a feed's valid records directly from the landed files."""
    return filter_valid_records(decode_sheets(read_sheet_files(inputs, feed), feed))
