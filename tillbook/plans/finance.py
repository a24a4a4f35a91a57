"""The daily financial mart: turnover, revenue and costs per business, in GBP.

A posting counts once for every early-settlement line, card type and history span that it matches.
Line and span matches are tracked as weights instead of duplicated rows. Postings are aggregated before
the store and span joins, so a very large merchant contributes only a few rows per day to those joins.
The many string keys are packed before the first shuffle and unpacked after the last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import is_in
from tillbook.functions.money import (
    cast_as_total,
    or_zero,
    safe_divide,
    weighted_amount,
    weighted_sum,
)
from tillbook.functions.payments import (
    DECLINED_STATUSES,
    IS_TURNOVER,
    SALE_AUTHORISATION,
    SETTLED_STATUSES,
)
from tillbook.functions.periods import to_date, month_start
from tillbook.operators.columns import derive, project, union_by_name, summarise
from tillbook.operators.joins import skew_join
from tillbook.operators.packing import (
    pack_strings,
    summarise_prepacked,
    get_string_columns,
    unpack_strings,
)
from tillbook.plans.managers import with_holders
from tillbook.sources.inputs import Inputs

# The posting types whose income counts towards each revenue measure. Representments earn no revenue.
REVENUE_TYPES = {
    "chargebackrevenue": (
        "Chargeback",
        "Refund Chargeback",
        "Second Chargeback",
        "Chargeback Reversal",
        "Dispute",
        "Dispute Response",
        "Dispute Reversal",
        "Pre-Arbitration",
        "Liability Assignment",
    ),
    "hrwrevenue": ("High-Risk Warning",),
    "refundrevenue": ("Refund", "Refund Reversal"),
    "creditrevenue": ("Credit Transfer",),
    "copyrevenue": ("Copy Request",),
}

_IS_SETTLED_REFUND = (
    f"(transactiontype = 'Refund' AND {is_in('transactionstatus', SETTLED_STATUSES)})"
)

FEE_MEASURES = {
    "turnover": f"IF({IS_TURNOVER}, transactionamountgbp, 0)",
    "msc": f"IF({IS_TURNOVER}, incomeamountgbp, 0)",
    "authfees": f"IF({is_in('transactionstatus', (*SETTLED_STATUSES, 'Pending'))}, transactionfeegbp, 0)",
    "declinefees": (
        f"IF({is_in('transactionstatus', DECLINED_STATUSES)}, IF(incomeamountgbp = 0, transactionfeegbp, incomeamountgbp), 0)"
    ),
    **{
        name: f"IF({is_in('transactiontype', types)}, incomeamountgbp, 0)"
        for name, types in REVENUE_TYPES.items()
    },
    "interchange_fee": f"IF({IS_TURNOVER} OR {_IS_SETTLED_REFUND}, interchangegbp, 0)",
}

MART_KEYS = (
    "transactiondate",
    "businessid",
    "businessname",
    "partnername",
    "channel",
    "pricingplan",
    "mid",
    "mcc",
    "firsttransactiondate",
    "merchantcountrycode",
    "merchantcountry",
    "cardissuecountry",
    "transactionclass",
    "transactioncurrency",
    "regionality",
    "scheme",
    "product",
    "cardproduct",
    "salesperson",
    "credit_debit",
    "consumer_commercial",
    "legal_entity",
)
MART_AMOUNTS = (
    *FEE_MEASURES,
    "totalrevenue",
    "schemefeessale",
    "schemefeesnonsale",
    "esmarkup",
    "esincome",
)

# Turnover and interchange in the transaction currency, and the amount and gross income of early settlements.
EXTRA_AMOUNTS = (
    "turnover_in_currency",
    "interchange_in_currency",
    "esamount",
    "esgrossincome",
)

_MASTER_DATA = ("channel", "salesperson", "legal_entity")

# Join the kind with few holders first, so that fewer rows enter the second join.
_SPAN_KINDS = ("legal_entity", "manager")


def get_marked_up_captures(authorisations: DataFrame, captures: DataFrame) -> DataFrame:
    """Return sale captures that were charged an early-settlement markup, with their income net of the markup."""
    sales = project(
        authorisations.filter(f"transactiontype = {SALE_AUTHORISATION}"),
        "principalid",
        "transactionid",
        "authamountgbp",
    )
    return project(
        skew_join(captures.filter("markupamount > 0"), sales, "principalid", "inner"),
        "transactioncaptureid",
        "transactionid",
        "authamountgbp",
        "totalincomegbp",
        "markupamountgbp",
        incomewithoutmarkupgbp=cast_as_total("totalincomegbp - markupamountgbp"),
    )


def with_fee_measures(postings: DataFrame) -> DataFrame:
    """Add ``in_scope`` and the fee measures. A measure is 0 where it doesn't apply."""
    return derive(postings, in_scope=f"IF({IS_TURNOVER}, 1, 0)", **FEE_MEASURES)


def _build_posting_lines(postings: DataFrame, card_types: DataFrame) -> DataFrame:
    """Left join postings to card types, one row per match, and add the transaction date and fee measures."""
    card_lookup = card_types.withColumnRenamed("card_name", "cardproduct")
    return derive(
        with_fee_measures(postings.join(card_lookup, "cardproduct", "left")),
        transactiondate=to_date("postingtime"),
        credit_debit="coalesce(credit_debit, '')",
        consumer_commercial="coalesce(consumer_commercial, '')",
    )


def _with_early_settlement(
    lines: DataFrame, marked_up_captures: DataFrame
) -> DataFrame:
    """Add each payment's early-settlement totals, with its early-settlement line count as the ``weight``."""
    early_totals = summarise(
        marked_up_captures,
        ["transactionid"],
        early_lines="count(*)",
        early_markup="sum(markupamountgbp)",
        early_income="sum(incomewithoutmarkupgbp)",
        early_amount="sum(authamountgbp)",
        early_gross_income="sum(totalincomegbp)",
    )
    return derive(
        skew_join(lines, early_totals, "transactionid"),
        weight="coalesce(early_lines, 1)",
    )


def _mart_measure_exprs() -> dict[str, str]:
    """Return the mart's aggregate expressions over weighted lines, assuming each line matches one span per kind."""
    mean_margin = safe_divide(or_zero(weighted_sum("customergppercent")), "sum(weight)")
    return dict(
        transactioncount="sum(in_scope * weight)",
        **{name: weighted_sum(name) for name in FEE_MEASURES},
        totalrevenue=weighted_sum("totalrevenuegbp"),
        schemefeessale=or_zero(weighted_sum("schemefeesgbp")),
        schemefeesnonsale=or_zero(weighted_sum("nonsales_schemefeesgbp")),
        esmarkup=or_zero("sum(early_markup)"),
        esincome=or_zero("sum(early_income)"),
        turnover_in_currency=weighted_sum("IF(in_scope = 1, transactionamount, 0)"),
        interchange_in_currency=weighted_sum(
            f"IF(in_scope = 1 OR {_IS_SETTLED_REFUND}, interchange, 0)"
        ),
        esamount=or_zero("sum(early_amount)"),
        esgrossincome=or_zero("sum(early_gross_income)"),
        customergppercent=f"CAST({mean_margin} AS decimal(18,6))",
        has_sales="bool_or(turnover > 0)",
        bid="businessid",
    )


def build_daily_mart(
    postings: DataFrame,
    marked_up_captures: DataFrame,
    history: DataFrame,
    card_types: DataFrame,
    stores: DataFrame,
    amount_cols: Sequence[str] = MART_AMOUNTS,
) -> DataFrame:
    """Aggregate postings to one row per day, business, store, card type and responsible manager."""
    lines = _build_posting_lines(postings, card_types)
    group_keys = [key for key in MART_KEYS if key not in _MASTER_DATA]
    string_keys = get_string_columns(lines, group_keys)
    lines = _with_early_settlement(pack_strings(lines, string_keys), marked_up_captures)
    totals = summarise_prepacked(
        lines,
        [key for key in group_keys if key not in string_keys],
        **_mart_measure_exprs(),
    )
    with_channel = totals.join(
        project(stores, "channel", mid="store_id"), "mid", "left"
    )
    filled_history = derive(
        history, holder="IF(kind = 'manager', coalesce(holder, ''), holder)"
    )
    enriched = with_holders(
        with_channel, "transactiondate", filled_history, *_SPAN_KINDS
    )
    return project(
        derive(
            unpack_strings(enriched, string_keys),
            channel="coalesce(channel, '')",
            salesperson="coalesce(manager, '')",
        ),
        *MART_KEYS,
        transactioncount="transactioncount * weight",
        **{name: cast_as_total(weighted_amount(name)) for name in amount_cols},
        customergppercent="customergppercent",
    )


def _summarise_by_month(daily_totals: DataFrame) -> DataFrame:
    def weighted_total(amount_expr: str) -> str:
        return cast_as_total(or_zero(weighted_sum(amount_expr)))

    return summarise(
        derive(daily_totals, period_start=month_start("transactiondate")),
        ["period_start", "bid"],
        transaction_count="sum(transactioncount * weight)",
        turnover=weighted_total("turnover"),
        acq_total_revenue=weighted_total("totalrevenue"),
        auto_early_settlement=weighted_total("esmarkup"),
        interchange_fee=weighted_total("interchange_fee"),
        scheme_fee=weighted_total("(schemefeessale + schemefeesnonsale)"),
        has_sales="bool_or(has_sales)",
    )


def summarise_mart_by_month(mart: DataFrame) -> DataFrame:
    """Aggregate the mart by month and business. ``has_sales`` is true if any mart row has positive turnover."""
    return _summarise_by_month(
        derive(mart, bid="businessid", weight="1", has_sales="turnover > 0")
    )


def summarise_postings_by_month(
    postings: DataFrame,
    marked_up_captures: DataFrame,
    history: DataFrame,
    card_types: DataFrame,
) -> DataFrame:
    """Compute the mart's monthly totals directly from postings, without shuffling its many grouping keys.

    Here ``has_sales`` is true if any posting has positive turnover. The totals depend only on the
    number of spans covering each day, so span holders are ignored.
    """
    lines = _with_early_settlement(
        _build_posting_lines(postings, card_types), marked_up_captures
    )
    daily_totals = summarise(
        lines, ["businessid", "transactiondate"], **_mart_measure_exprs()
    )
    return _summarise_by_month(
        with_holders(
            daily_totals, "transactiondate", derive(history, holder="''"), *_SPAN_KINDS
        )
    )


def _read_mart_sources(inputs: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    marked_up_captures = get_marked_up_captures(
        inputs.table("authorisations"), inputs.table("captures")
    )
    return (
        marked_up_captures,
        inputs.table("business_history"),
        inputs.lookup("card_types"),
    )


def build_daily_mart_from_inputs(
    postings: DataFrame, inputs: Inputs, amount_cols: Sequence[str] = MART_AMOUNTS
) -> DataFrame:
    """Build the daily mart for the given postings, reading all other tables from ``inputs``."""
    return build_daily_mart(
        postings, *_read_mart_sources(inputs), inputs.table("stores"), amount_cols
    )


def build_monthly_totals_from_inputs(postings: DataFrame, inputs: Inputs) -> DataFrame:
    """Build the monthly totals for the given postings, reading all other tables from ``inputs``."""
    return summarise_postings_by_month(postings, *_read_mart_sources(inputs))


def flag_sales_by_month(postings: DataFrame) -> DataFrame:
    """Derive flags for ``find_trading_months`` from the signs of sale amounts, for months that don't need totals."""
    sales = postings.filter(f"{IS_TURNOVER} AND transactionamountgbp != 0")
    return summarise(
        derive(sales, period_start=month_start("postingtime"), bid="businessid"),
        ["period_start", "bid"],
        has_sales="max(transactionamountgbp) > 0",
        is_positive="min(transactionamountgbp) > 0",
    )


def find_trading_months(
    postings: DataFrame, sales_flags: DataFrame, inputs: Inputs
) -> DataFrame:
    """Return the (month, business) pairs that have a mart row with positive turnover.

    ``sales_flags`` holds ``has_sales`` and ``is_positive`` for each pair. A pair whose total is known to be
    positive qualifies directly. The result depends on the mart's grain only where negative sales may
    offset positive ones, so the mart is built for those businesses alone.
    """
    trading_month_dfs = [sales_flags.filter("is_positive")]
    ambiguous_businesses = project(
        sales_flags.filter("has_sales AND NOT is_positive"), businessid="bid"
    )
    if not ambiguous_businesses.isEmpty():
        postings_to_check = skew_join(
            postings, ambiguous_businesses.distinct(), "businessid", "left_semi"
        )
        trading_month_dfs.append(
            summarise_mart_by_month(
                build_daily_mart_from_inputs(postings_to_check, inputs)
            ).filter("has_sales")
        )
    return union_by_name(project(df, "period_start", "bid") for df in trading_month_dfs)


def early_settlement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the captures that were charged an early-settlement markup."""
    inputs = Inputs(spark, data_dir)
    return get_marked_up_captures(
        inputs.table("authorisations"), inputs.table("captures")
    )


def posting_fee_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover, fee and revenue measures for each posting."""
    with_measures = with_fee_measures(Inputs(spark, data_dir).table("postings"))
    return project(with_measures, "datalakeid", "in_scope", *FEE_MEASURES)


def financial_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily financial mart from all postings."""
    inputs = Inputs(spark, data_dir)
    return build_daily_mart_from_inputs(inputs.table("postings"), inputs)


def financial_report_in_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily financial mart, including transaction-currency amounts and gross early-settlement amounts."""
    inputs = Inputs(spark, data_dir)
    return build_daily_mart_from_inputs(
        inputs.table("postings"), inputs, (*MART_AMOUNTS, *EXTRA_AMOUNTS)
    )


def financial_records_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the financial mart's totals by month and business, without building its fine-grained rows."""
    inputs = Inputs(spark, data_dir)
    return build_monthly_totals_from_inputs(inputs.table("postings"), inputs).drop(
        "has_sales"
    )
