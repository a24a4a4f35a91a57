"""Pricing profitability: revenue per price point, net of interchange and scheme fees."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_as_total, or_zero, weighted_sum
from tillbook.operators.columns import derive, project, summarise
from tillbook.operators.joins import skew_join, skew_and_salted_join, find_hot_keys
from tillbook.operators.packing import (
    pack_strings,
    summarise_prepacked,
    get_string_columns,
    unpack_strings,
)
from tillbook.operators.rates import with_rate
from tillbook.sources.inputs import Inputs

REPORT_KEYS = (
    "year",
    "month",
    "businessid",
    "businessname",
    "partnername",
    "superpartner",
    "firsttransactiondate",
    "mcc",
    "pricingplan",
    "regionality",
    "scheme",
    "transactiontype",
    "transactionstatus",
    "card_category",
    "secure_flag",
    "income_variable",
    "income_fixed_fee_gbp",
    "transaction_fee_gbp",
    "markup_variable",
    "markup_fee_gbp",
)

_PRICE_TERMS = (
    "incomevariable",
    "incomefixedfee",
    "transactionfeegbp",
    "markupvariable",
    "markupfixedfee",
)


def with_card_category(
    authorisations: DataFrame, product_cards: DataFrame
) -> DataFrame:
    """Add the ``card_category`` used to price each payment. Duplicate product entries produce one row per match."""
    products = project(
        product_cards,
        "scheme",
        "afs",
        productid="replace(productid, '^')",
        _subtype="coalesce(productsubtype, '')",
        _listed="card_category",
    )
    keyed_authorisations = derive(
        authorisations, _subtype="coalesce(productsubtype, '')"
    )
    return project(
        keyed_authorisations.join(
            products, ["scheme", "afs", "productid", "_subtype"], "left"
        ),
        *authorisations.columns,
        card_category="""CASE
            WHEN scheme = 'AM' THEN 'AMEX'
            WHEN scheme IN ('VI', 'MC') AND afs = 'C' AND productid IS NULL THEN 'CONCRED'
            ELSE _listed
        END""",
    )


def compute_profitability(
    postings: DataFrame,
    categorised_authorisations: DataFrame,
    captures: DataFrame,
    merchants: DataFrame,
    fx_rates: DataFrame,
) -> DataFrame:
    """Aggregate profitability by month, business, card category and price point.

    Each posting is counted once per capture. By this report's definition, ``net_revenue`` deducts
    non-sale scheme fees twice: once separately and once as part of ``scheme_fees``.
    """
    cards = project(
        with_rate(
            categorised_authorisations, fx_rates, "authcurrency", "GBP", "starttime"
        ),
        "principalid",
        "card_category",
        "rate",
        is_secure="protocolversion IS NOT NULL",
    )
    has_hot_payment = bool(find_hot_keys(captures, "principalid"))
    captures = captures.filter("principalid IS NOT NULL")
    if not has_hot_payment:
        # Repartition on the join key so the aggregation and the join with cards share one shuffle.
        captures = captures.repartition("principalid")
    charges = summarise(
        captures,
        ["principalid", *_PRICE_TERMS],
        captures="count(*)",
        markups="sum(markupamountgbp)",
    )
    string_columns = get_string_columns(postings, REPORT_KEYS)
    dated_postings = derive(
        postings.drop("transactionfeegbp"),
        year="year(postingtime)",
        month="month(postingtime)",
    )
    priced_postings = derive(
        skew_and_salted_join(
            pack_strings(dated_postings, string_columns),
            cards,
            charges,
            "principalid",
            has_hot_payment,
        ),
        secure_flag="IF(is_secure, 'SEC', 'NONSEC')",
        income_variable=f"CAST({or_zero('incomevariable')} * 0.01 AS decimal(11,6))",
        income_fixed_fee_gbp=f"CAST({or_zero('incomefixedfee')} * rate AS decimal(18,2))",
        transaction_fee_gbp=or_zero("transactionfeegbp"),
        markup_variable=f"CAST({or_zero('markupvariable')} * 0.01 AS decimal(11,6))",
        markup_fee_gbp=f"CAST({or_zero('markupfixedfee')} * rate AS decimal(18,2))",
        weight="coalesce(captures, 1)",
    )

    def weighted_total_expr(column: str) -> str:
        return cast_as_total(or_zero(weighted_sum(column)))

    totals = summarise_prepacked(
        priced_postings,
        [key for key in REPORT_KEYS if key not in (*string_columns, "superpartner")],
        transaction_count="sum(weight)",
        turnover=weighted_total_expr("transactionamountgbp"),
        total_revenue=weighted_total_expr("incomeamountgbp"),
        interchange_fee=weighted_total_expr("interchangegbp"),
        sale_fees=weighted_total_expr("schemefeesgbp"),
        non_sale_fees=weighted_total_expr("nonsales_schemefeesgbp"),
        markups=cast_as_total(or_zero("sum(markups)")),
    )
    fee_revenue = "transaction_fee_gbp * transaction_count"
    net_revenue = "total_revenue - interchange_fee - sale_fees - 2 * non_sale_fees"
    return project(
        unpack_strings(
            skew_join(
                totals,
                project(merchants, "superpartner", businessid="merchant_id"),
                "businessid",
            ),
            string_columns,
        ),
        *REPORT_KEYS,
        "transaction_count",
        "turnover",
        "total_revenue",
        "interchange_fee",
        scheme_fees=cast_as_total("sale_fees + non_sale_fees"),
        fee_revenue=cast_as_total(fee_revenue),
        markup_revenue="markups",
        net_revenue=cast_as_total(net_revenue),
        msc_margin=cast_as_total(f"{net_revenue} - {fee_revenue} - markups"),
    )


def _read_categorised_authorisations(inputs: Inputs) -> DataFrame:
    return with_card_category(
        inputs.table("authorisations"), inputs.lookup("product_cards")
    )


def card_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card pricing category for each payment."""
    return project(
        _read_categorised_authorisations(Inputs(spark, data_dir)),
        "principalid",
        "card_category",
    )


def pricing_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report turnover, costs and margin per month, business, card category and price point."""
    inputs = Inputs(spark, data_dir)
    postings, captures, merchants = map(
        inputs.table, ("postings", "captures", "merchants")
    )
    return compute_profitability(
        postings,
        _read_categorised_authorisations(inputs),
        captures,
        merchants,
        inputs.fx_rates(),
    )
