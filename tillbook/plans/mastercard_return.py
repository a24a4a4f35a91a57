"""The quarterly return to Mastercard: acquiring volumes and the size of the acceptance network."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.defaults import AS_OF
from tillbook.functions.literals import classify, literal, is_in
from tillbook.functions.money import convert_currency
from tillbook.functions.payments import (
    CLOSED_STORE_STATUS,
    COUNTER_CLASS,
    CREDIT_TRANSFER_CLASS,
    ACTIVE_STORE_STATUS,
    TRADING_TYPES,
    is_settled,
)
from tillbook.functions.periods import Period, previous_quarter
from tillbook.operators.columns import derive, project, union_by_name, summarise
from tillbook.operators.joins import skew_join
from tillbook.operators.packing import distinct_packed
from tillbook.operators.rates import with_rate
from tillbook.plans import scheme_returns as returns
from tillbook.sources.inputs import Inputs

IS_REPORTED = is_settled(TRADING_TYPES, scheme="Mastercard")

# The legal entities whose merchants the return covers, and the acquirer whose terminals it counts.
REPORTING_ENTITIES = (0, 10)
REPORTING_ACQUIRER = 10

# The scheme's names for the reporting buckets.
DOMESTIC = "Domestic Interchange Acquiring"
WITHIN_REGION = "International Acquiring Within Region"
OUTSIDE_REGION = "International Acquiring Outside of Region"
REPORTING_BUCKET = classify(
    "jurisdiction",
    {DOMESTIC: ["Domestic"], WITHIN_REGION: ["INTRA_SEPA"]},
    OUTSIDE_REGION,
)

# Maps (legal entity, is_maestro) to the member number (ICA) under which those volumes are filed.
ICAS = {("north", False): "70131", ("north", True): "70393", ("south", False): "70262"}

LINE_COLUMNS = (
    *returns.POSTING_COLUMNS,
    "transactionclass",
    *returns.COUNTRY_COLUMNS,
    "mcc",
    "transactionamountgbp",
    "amount_eur",
    *returns.PAYMENT_DETAIL_COLUMNS,
    "cp_cnp",
    "jurisdiction",
    "consumer_commercial",
    "debit_credit",
    "maestro_flag",
    *returns.CASHBACK_COLUMNS,
)
SUMMARY_KEYS = (
    "legal_entity",
    "merchantcountry",
    "transactiontype",
    "transactionstatus",
    "transactionclass",
    "productid",
    "afs",
    "mcc",
    "cp_cnp",
    "jurisdiction",
    "reporting_bucket",
    "consumer_commercial",
    "debit_credit",
    "maestro_flag",
    "cashback_currency",
)

# Additional grouping keys for the summary by BIN.
BIN_KEYS = ("acquirer_bin", "merchantcountrycode", "relationship", "productsubtype")


def get_in_scope_postings(
    postings: DataFrame, classes: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Inner join settled Mastercard trading postings to the class lookup and the jurisdictions of both countries."""
    purchase_classes = project(
        classes.filter(f"trans_class_id != {CREDIT_TRANSFER_CLASS}"),
        "trans_class_id",
        transactionclass="description",
    )
    in_scope = postings.filter(IS_REPORTED).join(purchase_classes, "transactionclass")
    for country_col, sepa_col in zip(
        returns.COUNTRY_COLUMNS, ("merchant_in_sepa", "issuer_in_sepa")
    ):
        in_scope = in_scope.join(
            project(
                jurisdictions.filter("mc"),
                **{country_col: "country_name", sepa_col: "sepa"},
            ),
            country_col,
        )
    return in_scope


def get_reportable_postings(
    postings: DataFrame, classes: DataFrame, jurisdictions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return in-scope postings that have an FX rate for their date, with EUR amount, card presence and jurisdiction."""
    in_scope = get_in_scope_postings(postings, classes, jurisdictions)
    return derive(
        with_rate(
            in_scope,
            rates,
            "transactioncurrency",
            "EUR",
            "postingtime",
            exact_case=True,
            how="inner",
        ),
        amount_eur=convert_currency("transactionamount", "rate"),
        cp_cnp=returns.CARD_PRESENCE,
        jurisdiction="""CASE
            WHEN merchantcountry = cardissuecountry THEN 'Domestic'
            WHEN merchant_in_sepa != issuer_in_sepa THEN 'INTER_EUROPEAN'
            WHEN merchant_in_sepa = issuer_in_sepa THEN IF(merchant_in_sepa, 'INTRA_SEPA', 'INTRA_NON_SEPA')
            ELSE 'INTER_REGIONAL'
        END""",
    )


def build_return_lines(
    payments: DataFrame, products: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the return's deduplicated lines from reportable postings enriched with payment details."""
    product_lookup = derive(products, product_key="lower(product_id)")
    classified = derive(
        derive(payments, product_key="lower(productid)").join(
            product_lookup, "product_key", "left"
        ),
        consumer_commercial="coalesce(consumer_or_commercial, 'CONSUMER')",
        debit_credit="IF(upper(debit_or_credit) = 'DEBIT', 'DEBIT', 'CREDIT')",
        maestro_flag="IF(is_maestro, 'MAESTRO', '')",
    )
    return distinct_packed(project(classified, *LINE_COLUMNS, *extra_cols))


def summarise_return_lines(
    lines: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the return's lines by month, reporting bucket, product and any ``extra_keys``."""
    return returns.aggregate_monthly_volumes(
        derive(lines, reporting_bucket=REPORTING_BUCKET), [*SUMMARY_KEYS, *extra_keys]
    )


def summarise_volumes_by_ica(
    lines: DataFrame, icas: Mapping[tuple[str, bool], str]
) -> DataFrame:
    """Aggregate lines by quarter and ICA (null if not mapped in ``icas``). Requires an ``is_maestro`` column."""
    ica_exprs = (
        f"IF(lower(legal_entity) = {literal(entity.lower())} AND is_maestro = {is_maestro}, {literal(ica)}, NULL)"
        for (entity, is_maestro), ica in icas.items()
    )
    group_keys = {
        "posting_year": "year(postingtime)",
        "posting_quarter": "quarter(postingtime)",
        "ica": f"coalesce({', '.join([*ica_exprs, 'string(NULL)'])})",
        "reporting_bucket": REPORTING_BUCKET,
        "consumer_commercial": "consumer_commercial",
        "debit_credit": "debit_credit",
        "is_refund": "lower(transactiontype) <=> 'refund'",
    }
    return summarise(
        derive(lines, **group_keys), group_keys, **returns.VOLUME_AGGREGATIONS
    )


def with_listed_bin(postings: DataFrame, bin_map: DataFrame) -> DataFrame:
    """Add the ``acquirer_bin`` extracted from each posting's reference, or null if it isn't in the BIN map."""
    known_bins = project(bin_map, acquirer_bin="bin").distinct()
    return skew_join(
        postings, known_bins, F.expr(f"{returns.ACQUIRER_BIN} = acquirer_bin")
    )


def compute_acceptance_counts(
    postings: DataFrame, stores: DataFrame, merchants: DataFrame, quarter: Period
) -> DataFrame:
    """Count a quarter's merchants, locations and terminals, returning eight rows of ``metric`` and ``total``.

    A merchant is new only if all its stores opened in the quarter, and lost only if all closed in it.
    """
    trading_stores = project(
        postings.filter(quarter.holds("postingtime")), store_id="mid", has_traded="true"
    ).distinct()
    in_scope_merchants = project(
        merchants.filter(is_in("legal_entity_id", REPORTING_ENTITIES)), "merchant_id"
    )
    store_flags = project(
        stores.join(trading_stores, "store_id", "left"),
        "merchant_id",
        active=f"status = {ACTIVE_STORE_STATUS} AND has_traded",
        opened=f"(status = {ACTIVE_STORE_STATUS} AND {quarter.holds('golive_date')}) IS TRUE",
        closed=f"(status = {CLOSED_STORE_STATUS} AND {quarter.holds('closed_suspended_dt')}) IS TRUE",
        equipped="size(terminals) > 0",
    )
    merchant_aggs = {
        "merchants": "int(bool_or(active))",
        "new_merchants": "int(bool_and(opened))",
        "lost_merchants": "int(bool_and(closed))",
        "locations": "count_if(active)",
        "new_locations": "count_if(opened AND equipped)",
        "lost_locations": "count_if(closed AND equipped)",
    }
    network_counts = summarise(
        summarise(store_flags, ["merchant_id"], **merchant_aggs).join(
            in_scope_merchants, "merchant_id"
        ),
        [],
        **{metric: f"coalesce(sum({metric}), 0)" for metric in merchant_aggs},
    )
    pos_terminals = returns.get_live_store_terminals(stores, merchants).filter(
        f"{returns.IS_RETAIL_TERMINAL} AND acquirer_id = {REPORTING_ACQUIRER} AND trans_class_id = {COUNTER_CLASS}"
    )
    terminal_counts = summarise(
        pos_terminals,
        [],
        pos_terminals="count(DISTINCT terminal_id)",
        pos_locations="count(DISTINCT store_id)",
    )
    return union_by_name(
        df.unpivot([], df.columns, "metric", "total")
        for df in (network_counts, terminal_counts)
    )


def build_return_lines_from_inputs(
    postings: DataFrame, inputs: Inputs, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the return's lines for the given postings, reading all other tables from ``inputs``."""
    reportable = get_reportable_postings(
        postings,
        inputs.lookup("transaction_classes"),
        inputs.lookup("jurisdictions"),
        inputs.fx_rates(),
    )
    payments = returns.with_payment_details(
        reportable,
        inputs.table("authorisations"),
        inputs.table("merchants"),
        inputs.lookup("currency_codes"),
    )
    return build_return_lines(
        payments, inputs.lookup("mastercard_products"), extra_cols
    )


def mastercard_quarterly_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments included in the Mastercard return, each with its classification."""
    inputs = Inputs(spark, data_dir)
    return build_return_lines_from_inputs(inputs.table("postings"), inputs)


def mastercard_quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the Mastercard volumes of all quarters by month, reporting bucket and product."""
    return summarise_return_lines(mastercard_quarterly_lines(spark, data_dir))


def mastercard_summary_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the Mastercard summary further by acquiring BIN, sales relationship, product subtype and fee region."""
    inputs = Inputs(spark, data_dir)
    lines = build_return_lines_from_inputs(
        with_listed_bin(inputs.table("postings"), inputs.lookup("bin_map")),
        inputs,
        BIN_KEYS,
    )
    fee_region = "IF(jurisdiction IN ('INTRA_SEPA', 'INTRA_NON_SEPA'), 'INTER_EUROPEAN', jurisdiction)"
    return derive(summarise_return_lines(lines, BIN_KEYS), fee_region=fee_region)


def mastercard_return_by_ica(
    spark: SparkSession, data_dir: str, icas: Mapping[tuple[str, bool], str] = ICAS
) -> DataFrame:
    """Sum each quarter's Mastercard volumes by the member number (ICA) under which they are filed."""
    inputs = Inputs(spark, data_dir)
    return summarise_volumes_by_ica(
        build_return_lines_from_inputs(
            inputs.table("postings"), inputs, ["is_maestro"]
        ),
        icas,
    )


def mastercard_acceptance_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count last quarter's active, new and lost merchants and locations, and the POS terminals."""
    tables = map(Inputs(spark, data_dir).table, ("postings", "stores", "merchants"))
    return compute_acceptance_counts(*tables, previous_quarter(as_of))
