"""Schemas and parsing for the small, manually maintained CSV lookup tables."""

from pyspark.sql import DataFrame

from tillbook.functions.literals import literal
from tillbook.sources.delimited import Layout, decode_records, filter_valid_records


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


LOOKUPS: dict[str, Layout] = {
    "billing_events": _string_columns("event_id", "billing_cycle", "recovery"),
    "bin_map": _string_columns(
        "invoice_account", "bin", "product", "processor", "settlement_entity"
    ),
    "card_types": _string_columns("card_name", "credit_debit", "consumer_commercial"),
    "currency_codes": {
        **_string_columns("alphabetic_code", "numeric_code"),
        "minor_unit": "int",
        "currency": "string",
    },
    "ica_map": _string_columns("ica", "product", "processor"),
    "jurisdictions": {
        "country_name": "string",
        "sepa": "boolean",
        "territory_of": "string",
        "mc": "boolean",
        "visa": "boolean",
    },
    "mastercard_products": {
        **_string_columns("product_id", "consumer_or_commercial", "debit_or_credit"),
        "is_maestro": "boolean",
    },
    "partner_channels": {
        **_string_columns("partner_id", "channel2"),
        "startrange": "date",
        "endrange": "date",
    },
    "product_cards": _string_columns(
        "scheme", "afs", "productid", "productsubtype", "card_category"
    ),
    "reason_codes": {
        "reason_code": "string",
        "tran_type": "int",
        "description": "string",
    },
    "reason_sub_codes": {
        **_string_columns("reason_code", "reason_sub_code"),
        "tran_type": "int",
    },
    "transaction_classes": {"trans_class_id": "int", "description": "string"},
    "visa_countries": {
        **_string_columns("country", "jurisdiction"),
        "is_micro_state": "boolean",
    },
}


def parse_lookup_records(lookup_files_df: DataFrame, name: str) -> DataFrame:
    """Parse a lookup's valid records, each with its ``line_no``. A missing file yields no rows."""
    return filter_valid_records(
        decode_records(lookup_files_df.filter(f"name = {literal(name)}"), LOOKUPS[name])
    )
