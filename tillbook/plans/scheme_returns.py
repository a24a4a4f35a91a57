"""Shared logic for the Mastercard and Visa quarterly returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import is_in
from tillbook.functions.money import from_minor_units
from tillbook.functions.payments import (
    CARD_NOT_PRESENT_CLASSES,
    CREDIT_TRANSFER_CLASS,
    ACTIVE_STORE_STATUS,
    ACTIVE_TERMINAL_STATUS,
    RETAILER,
    SALE_AUTHORISATION,
)
from tillbook.functions.text import cut
from tillbook.operators.columns import derive, project
from tillbook.operators.joins import skew_join, salted_join, find_hot_keys
from tillbook.operators.packing import (
    pack_strings,
    summarise_packed,
    get_string_columns,
    unpack_strings,
)
from tillbook.sources.inputs import Inputs

CARD_PRESENCE = f"""CASE
    WHEN trans_class_id = {CREDIT_TRANSFER_CLASS} THEN 'Credit Transfer'
    WHEN {is_in("trans_class_id", CARD_NOT_PRESENT_CLASSES)} THEN 'CNP'
    ELSE 'CP'
END"""

ACQUIRER_BIN = cut("arn", 2, 7)

IS_RETAIL_TERMINAL = (
    f"(terminal_status = {ACTIVE_TERMINAL_STATUS} AND merchant_type = {RETAILER})"
)

POSTING_COLUMNS = (
    "postingtime",
    "transactionid",
    "transactiontype",
    "transactionstatus",
)
COUNTRY_COLUMNS = ("merchantcountry", "cardissuecountry")
PAYMENT_DETAIL_COLUMNS = ("productid", "afs", "legal_entity")
CASHBACK_COLUMNS = ("cashback_currency", "cashback_value")
VOLUME_AGGREGATIONS = {
    "transaction_count": "count(transactionid)",
    "amount_gbp": "sum(transactionamountgbp)",
    "amount_eur": "sum(amount_eur)",
}

# String columns used to classify a posting. The payment detail joins don't read them, so they can be packed.
_CLASSIFICATION_COLUMNS = (
    "transactiontype",
    "transactionstatus",
    *COUNTRY_COLUMNS,
    "jurisdiction",
    "transactionclass",
    "cp_cnp",
    "mcc",
)


def extract_cashback(authorisations: DataFrame, currency_codes: DataFrame) -> DataFrame:
    """Return the cashback on each sale in major currency units, or null if the currency's precision is unknown."""
    sales = authorisations.filter(
        f"transactiontype = {SALE_AUTHORISATION} AND other_amount != 0"
    )
    return project(
        sales.join(
            project(currency_codes, "minor_unit", authcurrency="alphabetic_code"),
            "authcurrency",
            "left",
        ),
        "principalid",
        "transactionid",
        cashback_currency="authcurrency",
        cashback_value=from_minor_units("other_amount", "minor_unit"),
    )


def with_payment_details(
    postings: DataFrame,
    authorisations: DataFrame,
    merchants: DataFrame,
    currency_codes: DataFrame,
) -> DataFrame:
    """Enrich postings with card product, funding source, acquiring company and cashback."""
    string_columns = get_string_columns(postings, _CLASSIFICATION_COLUMNS)
    df = pack_strings(postings, string_columns)
    df = skew_join(
        df,
        project(authorisations, "principalid", "productid", "productsubtype", "afs"),
        "principalid",
    )
    df = skew_join(
        df, project(merchants, "legal_entity", businessid="merchant_id"), "businessid"
    )
    cashback = extract_cashback(authorisations, currency_codes).drop("principalid")
    df = salted_join(
        df,
        cashback.distinct(),
        "transactionid",
        may_be_hot=bool(find_hot_keys(cashback, "transactionid")),
    )
    return unpack_strings(df, string_columns)


def aggregate_monthly_volumes(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate a return's counts and amounts by year, quarter, month and ``keys``. Refunds stay positive."""
    periods = {
        f"posting_{part}": f"{part}(postingtime)"
        for part in ("year", "quarter", "month")
    }
    with_periods = derive(lines, **periods)
    return summarise_packed(
        with_periods,
        [*periods, *keys],
        **VOLUME_AGGREGATIONS,
        cashback_value="sum(cashback_value)",
    )


def get_live_store_terminals(stores: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return one row per terminal, with its ``merchant_type``, for active stores that match a merchant."""
    active_stores = project(
        stores.filter(f"status = {ACTIVE_STORE_STATUS}"),
        "store_id",
        "merchant_id",
        "terminals",
    )
    joined = skew_join(
        active_stores,
        project(merchants, "merchant_id", "merchant_type"),
        "merchant_id",
        "inner",
    )
    return joined.selectExpr(
        "store_id", "merchant_id", "merchant_type", "inline(terminals)"
    )


def cashback_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cashback on each sale."""
    inputs = Inputs(spark, data_dir)
    return extract_cashback(
        inputs.table("authorisations"), inputs.lookup("currency_codes")
    )
