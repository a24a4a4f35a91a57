"""The Visa quarterly return: acquiring volumes and acceptance network counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import classify, literal, is_in, translate
from tillbook.functions.money import convert_currency
from tillbook.functions.payments import (
    COUNTER_CLASS,
    PAYMENT_FACILITATOR,
    SALE_TYPES,
    is_settled,
)
from tillbook.functions.periods import Period
from tillbook.operators.columns import derive, create_literal_df, project, summarise
from tillbook.operators.packing import distinct_packed
from tillbook.operators.rates import with_rate
from tillbook.plans import scheme_returns as returns
from tillbook.sources.inputs import Inputs

IS_REPORTED = is_settled((*SALE_TYPES, "Representment"), scheme="Visa")

# Default reporting period.
FIRST_DAY = date(2023, 8, 1)
LAST_DAY = date(2023, 8, 31)

# Visa's classifications of account funding sources, card products and merchant categories.
FUNDING_SOURCES = {
    "credit": ("C",),
    "deferred debit/charge": ("H", "R"),
    "debit": ("D",),
    "prepaid": ("P",),
}
PRODUCT_GROUPS = {
    "Consumer": (
        "A",
        "B",
        "C",
        "D",
        "F",
        "F2",
        "I",
        "I1",
        "I2",
        "J3",
        "L",
        "N",
        "N1",
        "N2",
        "P",
        "U",
        "V",
    ),
    "Commercial": ("K", "K1", "S", "S1", "S2", "S3", "S4", "S5", "X", "X1"),
    "Business": ("G", "G1", "G3", "G4", "G5", "S6"),
    "Private Label": ("Q", "Q2", "Q3", "Q4", "Q5", "Q6"),
}
SPEND_CLASSES = {
    "everydayspend": (
        "4111",
        "4112",
        "4131",
        "4900",
        "5411",
        "5541",
        "5542",
        "8398",
        "9311",
    )
}
EUROPEAN_ZONES = ("DOMESTIC", "EUROPE_EEA", "EUROPE_OTHERS")

# Maps acquirer id to acquiring company.
COMPANIES = {9: "north", 10: "north", 17: "south"}

# Maps each count name to a tuple of:
# (terminal filter, column whose distinct values are counted, whether to count per acquirer id).
ACCEPTANCE_COUNT_SPECS = {
    "merchants": (returns.IS_RETAIL_TERMINAL, "merchant_id", True),
    "outlets": (returns.IS_RETAIL_TERMINAL, "store_id", True),
    "terminals": (returns.IS_RETAIL_TERMINAL, "terminal_id", False),
    "counter_terminals": (
        f"{returns.IS_RETAIL_TERMINAL} AND trans_class_id = {COUNTER_CLASS}",
        "terminal_id",
        False,
    ),
    "facilitators": (f"merchant_type = {PAYMENT_FACILITATOR}", "merchant_id", False),
    "sponsored_outlets": (f"merchant_type = {PAYMENT_FACILITATOR}", "store_id", False),
}

# Metrics in report order, as (caption, key in ACCEPTANCE_COUNT_SPECS).
METRICS = (
    ("Retail merchants", "merchants"),
    ("Retail outlets", "outlets"),
    ("Terminals", "terminals"),
    ("Conventional terminals", "terminals"),
    ("Terminals that read chips", "counter_terminals"),
    ("Terminals that take contactless payments", "counter_terminals"),
    ("Terminals that take a PIN", "counter_terminals"),
    ("Terminals that read magnetic stripes", "counter_terminals"),
    ("Payment facilitators", "facilitators"),
    ("Outlets sponsored by payment facilitators", "sponsored_outlets"),
)

LINE_COLUMNS = (
    *returns.POSTING_COLUMNS,
    *returns.COUNTRY_COLUMNS,
    "mcc",
    "product",
    "transactionamountgbp",
    "amount_eur",
    "acquirer_bin",
    *returns.PAYMENT_DETAIL_COLUMNS,
    "cp_cnp",
    "jurisdiction",
    "is_micro_state",
    *returns.CASHBACK_COLUMNS,
)
SUMMARY_KEYS = (
    "acquirer_bin",
    "legal_entity",
    *returns.COUNTRY_COLUMNS,
    "transactiontype",
    "productid",
    "afs",
    "funding",
    "product_group",
    "mcc",
    "product",
    "cp_cnp",
    "jurisdiction",
    "is_micro_state",
    "spend_class",
    "cashback_currency",
)


def build_return_lines(
    payments: DataFrame, classes: DataFrame, countries: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build deduplicated return lines from postings with payment details. All lookups are left joins."""
    df = payments.join(
        project(classes, "trans_class_id", transactionclass="description"),
        "transactionclass",
        "left",
    )
    df = derive(
        df, merchant_key="lower(merchantcountry)", issuer_key="lower(cardissuecountry)"
    )
    merchant_zones = project(
        countries,
        "is_micro_state",
        merchant_key="lower(country)",
        merchant_zone="upper(jurisdiction)",
    )
    issuer_zones = project(
        countries, issuer_key="lower(country)", issuer_zone="upper(jurisdiction)"
    )
    df = df.join(merchant_zones, "merchant_key", "left").join(
        issuer_zones, "issuer_key", "left"
    )
    shared_zone = "IF(merchant_zone = issuer_zone, merchant_zone, NULL)"
    classified = derive(
        with_rate(
            df, rates, "transactioncurrency", "EUR", "postingtime", exact_case=True
        ),
        amount_eur=convert_currency("transactionamount", "rate"),
        acquirer_bin=returns.ACQUIRER_BIN,
        cp_cnp=returns.CARD_PRESENCE,
        jurisdiction=f"""CASE
            WHEN merchantcountry = cardissuecountry OR {shared_zone} = 'DOMESTIC' THEN 'Domestic'
            WHEN {shared_zone} = 'EUROPE_EEA' THEN 'Europe_EEA'
            WHEN {is_in("merchant_zone", EUROPEAN_ZONES)} AND {is_in("issuer_zone", EUROPEAN_ZONES)}
                THEN 'Europe_Non_EEA'
            ELSE 'International'
        END""",
        is_micro_state="is_micro_state IS TRUE",
    )
    return distinct_packed(project(classified, *LINE_COLUMNS))


def build_return_summary(lines: DataFrame) -> DataFrame:
    """Aggregate return lines by month, jurisdiction, funding source, product group and spend class."""
    classified = derive(
        lines,
        funding=classify("upper(afs)", FUNDING_SOURCES),
        product_group=classify("upper(productid)", PRODUCT_GROUPS),
        spend_class=classify("mcc", SPEND_CLASSES, "standard"),
    )
    return returns.aggregate_monthly_volumes(classified, SUMMARY_KEYS)


def compute_acceptance_counts(stores: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute acceptance counts in a single pass: one row per metric with matching terminals, one column per company.

    For metrics counted per acquirer id, a company's total is the sum of its ids' counts. Equal
    counts are included only once, as the return's definition requires.
    """
    count_structs = ", ".join(
        f"struct({literal(count_name)} AS tally, {predicate} AS qualifies, CAST({column} AS string) AS value, "
        f"{'acquirer_id' if per_acquirer else '0'} AS scope)"
        for count_name, (
            predicate,
            column,
            per_acquirer,
        ) in ACCEPTANCE_COUNT_SPECS.items()
    )
    terminals = returns.get_live_store_terminals(stores, merchants).filter(
        is_in("acquirer_id", COMPANIES)
    )
    exploded = terminals.selectExpr(
        f"{translate('acquirer_id', COMPANIES)} AS company",
        f"inline(array({count_structs}))",
    )
    counts = summarise(
        exploded.filter("qualifies"),
        ["tally", "company", "scope"],
        total="count(DISTINCT value)",
    )
    company_aggs = {
        name: f"sum(total) FILTER (WHERE company = {literal(name)})"
        for name in COMPANIES.values()
    }
    totals = summarise(counts.drop("scope").distinct(), ["tally"], **company_aggs)
    metric_rows = [
        (metric_no, *metric) for metric_no, metric in enumerate(METRICS, start=1)
    ]
    metrics = create_literal_df(
        stores.sparkSession, metric_rows, "metric_no int, caption string, tally string"
    )
    return metrics.join(totals, "tally").drop("tally")


def visa_acceptance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each acquiring company's merchants, outlets, terminals and payment facilitators."""
    inputs = Inputs(spark, data_dir)
    return compute_acceptance_counts(inputs.table("stores"), inputs.table("merchants"))


def visa_quarterly_lines(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """List the classified payments in the Visa return for a date range."""
    inputs = Inputs(spark, data_dir)
    postings = inputs.table("postings").filter(
        f"{Period(first_day, last_day).holds('postingtime')} AND {IS_REPORTED}"
    )
    payments = returns.with_payment_details(
        postings,
        inputs.table("authorisations"),
        inputs.table("merchants"),
        inputs.lookup("currency_codes"),
    )
    return build_return_lines(
        payments,
        *map(inputs.lookup, ("transaction_classes", "visa_countries")),
        inputs.fx_rates(),
    )


def visa_quarterly_summary(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Aggregate Visa volumes for a date range by the return's reporting dimensions."""
    return build_return_summary(
        visa_quarterly_lines(spark, data_dir, first_day, last_day)
    )
