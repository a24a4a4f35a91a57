"""Datasets on directly contracted UK merchants, delivered to an external partner."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import literal, is_in_ignore_case
from tillbook.functions.money import cast_as_total, weighted_sum
from tillbook.functions.payments import (
    ACTIVE_STORE_STATUS,
    ACTIVE_TERMINAL_STATUS,
    TRADING_TYPES,
    is_settled,
)
from tillbook.functions.periods import Period, to_date
from tillbook.functions.text import join_with_commas
from tillbook.operators.columns import derive, project, summarise
from tillbook.operators.joins import (
    skew_join,
    skew_and_salted_join,
    collapse_duplicates,
)
from tillbook.operators.packing import (
    pack_strings,
    summarise_prepacked,
    get_string_columns,
    unpack_strings,
)
from tillbook.plans.payouts import get_latest_payees, resolve_settlement_currencies
from tillbook.sources.inputs import Inputs

HOME_COUNTRY = "GB"
TAXI_MCC = "4121"
IS_DIRECT_TRADE = is_settled(
    TRADING_TYPES, relationship="Direct", merchantcountrycode=HOME_COUNTRY
)

# Postings before this period are ignored when computing a store's last activity date.
ACTIVITY_PERIOD = Period(date(2023, 1, 1))

DAILY_KEYS = (
    "transaction_date",
    "transactiontype",
    "transactionstatus",
    "last_activity_date",
    "firsttransactiondate",
    "scheme",
    "product",
    "relationship",
    "mcc",
    "transactionclass",
    "merchantcountrycode",
    "merchantcountry",
    "businessid",
    "mid",
    "terminalid",
    "transactioncurrency",
    "merchant_proprietor_type",
    "settlement_currency",
)

_STORE_ATTRIBUTES = ("last_activity_date", "merchant_proprietor_type")
_LOCALITY_COLUMNS = ("address_line2", "address_line3", "address_line4")
_TOWN_COLUMNS = ("city", "country_code", "zip")


def get_proprietor_types(stores: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return the active stores referenced by an active UK terminal, with their merchant's proprietor type.

    A terminal may reference a store or its merchant. Exploding each store into both ids allows an
    equi-join, whereas an OR condition would compare all pairs.
    """
    terminals = stores.selectExpr("inline(terminals)").filter(
        f"terminal_status = {ACTIVE_TERMINAL_STATUS} AND {is_in_ignore_case('country_code', [HOME_COUNTRY])}"
    )
    store_keys = stores.filter(f"status = {ACTIVE_STORE_STATUS}").selectExpr(
        "store_id",
        "merchant_id",
        "explode(CAST(array(store_id, merchant_id) AS array<string>)) AS mid",
    )
    matched = (
        skew_join(store_keys, project(terminals, "mid").distinct(), "mid", "left_semi")
        .drop("mid")
        .distinct()
    )
    proprietors = project(merchants, "merchant_id", "merchant_proprietor_type")
    return project(
        skew_join(matched, proprietors, "merchant_id"),
        "store_id",
        "merchant_proprietor_type",
    )


def summarise_daily_transactions(
    postings: DataFrame, currencies: DataFrame, proprietors: DataFrame
) -> DataFrame:
    """Aggregate direct card-not-present transactions into daily totals per store, excluding taxis."""
    cnp_postings = postings.filter(
        f"{IS_DIRECT_TRADE} AND lower(product) = 'cnp' AND mcc != {literal(TAXI_MCC)}"
    )
    currency_counts = collapse_duplicates(
        project(currencies, "settlement_currency", transactionid="external_ref"),
        "events",
    )
    string_columns = get_string_columns(cnp_postings, DAILY_KEYS)
    packed = pack_strings(
        derive(cnp_postings, transaction_date=to_date("postingtime")), string_columns
    )
    weighted = derive(
        skew_join(packed, currency_counts, "transactionid"),
        weight="coalesce(events, 1)",
    )
    totals = summarise_prepacked(
        weighted,
        [key for key in DAILY_KEYS if key not in (*string_columns, *_STORE_ATTRIBUTES)],
        transaction_count="sum(IF(transactionid IS NULL, 0, weight))",
        amount=cast_as_total(weighted_sum("transactionamount")),
        amount_gbp=cast_as_total(weighted_sum("transactionamountgbp")),
    )
    recent_postings = postings.filter(ACTIVITY_PERIOD.holds("postingtime"))
    activity = summarise(
        recent_postings, ["mid"], last_activity_date=to_date("max(postingtime)")
    )
    totals = skew_and_salted_join(
        totals,
        activity,
        proprietors.withColumnRenamed("store_id", "mid"),
        "mid",
        may_be_hot=False,
    )
    return project(
        unpack_strings(totals, string_columns),
        *DAILY_KEYS,
        "transaction_count",
        "amount",
        "amount_gbp",
    )


def build_merchant_profiles(
    postings: DataFrame, merchants: DataFrame, payees: DataFrame
) -> DataFrame:
    """Return the company details, formatted address and bank account of merchants with direct transactions."""
    direct_merchants = project(
        postings.filter(IS_DIRECT_TRADE),
        merchant_id="businessid",
        created_on="firsttransactiondate",
    )
    company_exprs = {
        "company_name": "merchant_name",
        "company_type": "legal_entity_id",
        "registration_number": "merchant_reg_number",
        "company_address": join_with_commas(
            "address_line1", *_LOCALITY_COLUMNS, *_TOWN_COLUMNS
        ),
        "street": "trim(address_line1)",
        "locality": f"trim(TRAILING ',' FROM {join_with_commas(*_LOCALITY_COLUMNS)})",
    }
    joined = (
        direct_merchants.distinct()
        .join(merchants, "merchant_id", "left")
        .join(payees, "merchant_id", "left")
    )
    columns = (
        "merchant_id",
        "created_on",
        *company_exprs,
        *_TOWN_COLUMNS,
        "bank_sort_code",
        "bank_account_number",
    )
    return project(derive(joined, **company_exprs), *columns)


def store_proprietor_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stores that trade through an active UK terminal, with their merchant's proprietor type."""
    inputs = Inputs(spark, data_dir)
    return get_proprietor_types(inputs.table("stores"), inputs.table("merchants"))


def direct_daily_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily card-not-present payments for each direct UK store."""
    inputs = Inputs(spark, data_dir)
    currencies = resolve_settlement_currencies(
        inputs.table("ledger_events"), inputs.table("stores")
    )
    return summarise_daily_transactions(
        inputs.table("postings"), currencies, store_proprietor_types(spark, data_dir)
    )


def direct_merchant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile for every direct UK merchant with settled transactions."""
    inputs = Inputs(spark, data_dir)
    return build_merchant_profiles(
        inputs.table("postings"),
        inputs.table("merchants"),
        get_latest_payees(inputs.table("stores")),
    )
