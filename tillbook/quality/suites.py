"""Data quality suite definitions. Each suite returns its results instead of raising on a failed check."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import AS_OF
from tillbook.functions.literals import literal
from tillbook.functions.periods import days_before
from tillbook.operators import checks
from tillbook.operators.columns import union_by_name
from tillbook.plans import revenue
from tillbook.sources.clearing import REFUND_FEE, SALE_FEE, clearing_records
from tillbook.sources.inputs import Inputs
from tillbook.sources.lookups import parse_lookup_records

# Columns that should each be a unique, non-null key of their table.
SOURCE_KEYS = {
    "postings": ("datalakeid",),
    "authorisations": ("principalid", "transactionid"),
    "captures": ("transactioncaptureid",),
    "ledger_events": ("transaction_id", "external_ref"),
}

# Each entry is a lookup name followed by the columns that together should form a unique key.
LOOKUP_KEYS = (
    ("bin_map", "invoice_account", "bin"),
    ("billing_events", "event_id"),
    ("currency_codes", "alphabetic_code"),
    ("currency_codes", "numeric_code"),
    ("mastercard_products", "product_id"),
    ("visa_countries", "country"),
)

CLEARING_RULES = (
    checks.Rule(
        "same_currency", "currency_code", "currency_code = transaction_currency_code"
    ),
    checks.accepted_values("fee_code", (SALE_FEE, REFUND_FEE), test="fee_code"),
    checks.at_least("amount", 0, test="amount"),
    checks.at_least("extended_fee", 0, test="extended_fee"),
)

_OPTIONAL_IN_REVENUE_REPORT = ("mcc", "first_transaction_date")
REVENUE_RULES = (
    *(
        checks.not_null(column)
        for column in revenue.REPORT_KEYS
        if column not in _OPTIONAL_IN_REVENUE_REPORT
    ),
    *(
        checks.not_null(column)
        for column in ("transaction_count", *revenue.REPORT_AMOUNTS)
    ),
    checks.accepted_values("is_first_trading_month", ("Yes", "No")),
    checks.accepted_values("existing_or_new", ("Existing", "New", "Unknown")),
)

FRESHNESS_THRESHOLD_DAYS = 7


def check_source_keys(
    spark: SparkSession, data_dir: str, keys: Mapping[str, Sequence[str]] = SOURCE_KEYS
) -> DataFrame:
    """List duplicate values and count nulls in the source tables' key columns."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        checks.find_key_violations(inputs.table(table), column).selectExpr(
            f"{literal(table)} AS table_name", f"{literal(column)} AS column_name", "*"
        )
        for table, columns in keys.items()
        for column in columns
    )


def check_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate keys in the lookups. Duplicate keys cause join fan-out in reports."""
    files = Inputs(spark, data_dir).table("lookup_files")
    return union_by_name(
        checks.summarise_key_quality(
            parse_lookup_records(files, lookup), columns
        ).selectExpr(
            f"{literal(lookup)} AS lookup_name",
            f"{literal('|'.join(columns))} AS key_name",
            "*",
        )
        for lookup, *columns in LOOKUP_KEYS
    )


def check_clearing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clearing records that violate the reconciliation's assumptions, with one row per failed rule."""
    return checks.list_failures(
        clearing_records(Inputs(spark, data_dir)), CLEARING_RULES, ["path", "line_no"]
    )


def check_revenue_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the failing rows for each revenue report rule."""
    return checks.count_failures(
        revenue.combined_revenue_report(spark, data_dir, as_of), REVENUE_RULES
    )


def check_postings_freshness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count postings for each of the last seven days and flag days that have none."""
    daily_counts = checks.count_rows_per_day(
        Inputs(spark, data_dir).table("postings"),
        "postingtime",
        days_before(as_of, FRESHNESS_THRESHOLD_DAYS),
    )
    return daily_counts.withColumnRenamed("day", "posting_date")
