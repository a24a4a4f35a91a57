"""Finance's monthly revenue and profit report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.defaults import AS_OF
from tillbook.functions.literals import literal, is_in, translate
from tillbook.functions.money import cast_as_total, or_zero, weighted_sum
from tillbook.functions.periods import Period, month_start, year_to_date
from tillbook.operators.columns import derive, project, union_by_name, summarise
from tillbook.operators.joins import skew_join, expand_duplicates
from tillbook.operators.packing import summarise_packed
from tillbook.operators.spans import join_spans_as_of
from tillbook.plans import adjustments, finance
from tillbook.plans.managers import with_holders
from tillbook.session import run_concurrently
from tillbook.sources.inputs import Inputs
from tillbook.storage.scratch import materialise

# Placeholder business IDs for adjustments with no merchant, mapped to (name, channel).
# The first has no name and falls back to the adjustment's comment.
BUCKETS = {
    999991: (None, ""),
    999992: ("ATM", "ATM"),
    999993: ("Issuing", "Other"),
    999994: ("ACQ Business Account", "Other"),
    999995: ("Gateway Fees - Acceptance COS", "Other"),
}

# Each profit measure subtracts its costs from the previous measure, starting from total revenue.
PROFIT_CHAIN = {
    "net_revenue": (
        "interchange_fee",
        "scheme_fee",
        "manual_adjustment_cost",
        "fx_cost",
        "three_ds_cost",
    ),
    "gross_profit": (
        "partner_commission",
        "third_party_gateway_cost",
        "remittance_cost",
    ),
    "adjusted_gross_profit": (
        "value_allocated_scheme_fee",
        "value_allocated_interchange",
    ),
}

REPORT_KEYS = (
    "period_start",
    "business_id",
    "business_name",
    "channel",
    "partner_name",
    "legal_entity",
    "mcc",
    "first_transaction_date",
    "existing_or_new",
    "is_first_trading_month",
    "comment",
    "merchant_account_manager",
    "partner_account_manager",
)
REPORT_AMOUNTS = (
    "turnover",
    "acq_revenue",
    "total_revenue",
    "interchange_fee",
    "scheme_fee",
    *PROFIT_CHAIN,
)

# Columns for the profit and loss layout: each revenue and cost item precedes the total it contributes to.
STATEMENT_AMOUNTS = (
    "turnover",
    "acq_revenue",
    "auto_early_settlement",
    *adjustments.PRODUCT_REVENUES,
    "total_revenue",
    *(name for measure, costs in PROFIT_CHAIN.items() for name in (*costs, measure)),
    "sales_commission",
)


def _profit_measure_exprs(amount_columns: Sequence[str]) -> dict[str, str]:
    subtotal_expr = " + ".join(
        map(or_zero, ["acq_total_revenue", *adjustments.PRODUCT_REVENUES])
    )
    derived_exprs = {
        "acq_revenue": f"{or_zero('acq_total_revenue')} - {or_zero('auto_early_settlement')}",
        "total_revenue": subtotal_expr,
    }
    for measure, costs in PROFIT_CHAIN.items():
        subtotal_expr = derived_exprs[measure] = " - ".join(
            [subtotal_expr, *map(or_zero, costs)]
        )
    return {
        name: cast_as_total(derived_exprs.get(name, or_zero(name)))
        for name in amount_columns
    }


def build_revenue_lines(
    monthly_totals: DataFrame,
    adjustments_pivot: DataFrame,
    scheme_fees: DataFrame,
    amount_columns: Sequence[str] = REPORT_AMOUNTS,
) -> DataFrame:
    """Union processing totals, manual adjustments and non-sale fees, and compute each line's profit measures.

    Fee lines are deduplicated on month, business, comment and amount.
    """
    processing_lines = derive(
        monthly_totals, source="'FINANCIAL_REPORT_RECORD'", comment="''"
    )
    adjustment_lines = derive(
        adjustments_pivot,
        source="'MANUAL_ADJUSTMENT'",
        interchange_fee="interchange_adjustment",
        scheme_fee="scheme_fee_adjustment",
    )
    fee_lines = project(
        scheme_fees,
        "period_start",
        "bid",
        "comment",
        "scheme_fee",
        source="'NON_SALES_SCHEME_FEE'",
    )
    return project(
        union_by_name([processing_lines, adjustment_lines, fee_lines.distinct()]),
        "source",
        "period_start",
        "bid",
        "comment",
        "has_sales",
        transaction_count=or_zero("transaction_count"),
        **_profit_measure_exprs(amount_columns),
    )


def with_account_managers(
    months: DataFrame,
    merchants: DataFrame,
    business_history: DataFrame,
    partner_channels: DataFrame,
    as_of: date,
) -> DataFrame:
    """Add the merchant, channel and account managers to ``months``, which has one row per ``period_start`` and ``bid``.

    The partner's channel determines the role of a business's manager: merchant account manager for
    direct sales, partner account manager for an ISO. Referred businesses have both. Overlapping validity
    spans produce multiple rows, or a ``weight`` above 1 when they have the same managers.
    """
    df = months.join(merchants.withColumnRenamed("merchant_id", "bid"), "bid", "left")
    df = with_holders(
        df, "period_start", business_history, "manager", "secondary", open_end=as_of
    )
    channels = project(
        partner_channels,
        "partner_id",
        "channel2",
        valid_from="startrange",
        valid_to="endrange",
    )
    return derive(
        join_spans_as_of(df, channels, "partner_id", "period_start"),
        merchant_account_manager=(
            "coalesce(CASE upper(channel2) WHEN 'DIRECT' THEN manager WHEN 'REFERRAL' THEN secondary END, '')"
        ),
        partner_account_manager="coalesce(IF(upper(channel2) IN ('ISO', 'REFERRAL'), manager, NULL), '')",
    )


def build_revenue_report(
    lines: DataFrame,
    trading_months: DataFrame,
    merchants: DataFrame,
    business_history: DataFrame,
    partner_channels: DataFrame,
    as_of: date,
) -> DataFrame:
    """Aggregate the output of ``build_revenue_lines`` by month, business and account managers.

    ``lines`` is read twice. ``trading_months`` lists each ``period_start`` and ``bid`` with turnover,
    across the full history.
    """
    month_dfs = [
        project(lines, "period_start", "bid"),
        project(trading_months, "period_start", "bid", has_traded="true"),
    ]
    business_months = project(
        summarise(
            union_by_name(month_dfs),
            ["period_start", "bid"],
            has_traded="bool_or(has_traded AND bid IS NOT NULL)",
        ),
        "period_start",
        "bid",
        first_month="min(IF(has_traded, period_start, NULL)) OVER (PARTITION BY bid)",
    )
    manager_assignments = with_account_managers(
        business_months, merchants, business_history, partner_channels, as_of
    )
    joined_lines = skew_join(
        lines,
        manager_assignments.withColumnsRenamed(
            {"period_start": "month", "bid": "business"}
        ),
        F.expr("period_start <=> month AND bid <=> business"),
    )
    is_bucket = is_in("bid", BUCKETS)
    bucket_name = translate("bid", {bid: name for bid, (name, _) in BUCKETS.items()})
    bucket_channel = translate(
        "bid", {bid: channel for bid, (_, channel) in BUCKETS.items()}
    )
    enriched_lines = derive(
        joined_lines,
        business_id=f"IF({is_bucket}, 'ADJ', CAST(bid AS string))",
        business_name=f"IF({is_bucket}, coalesce({bucket_name}, comment), coalesce(merchant_name, ''))",
        channel=f"coalesce({bucket_channel}, channel, '')",
        partner_name="coalesce(partner_name, '')",
        legal_entity="coalesce(legal_entity, '')",
        first_transaction_date="firsttransactiondate",
        existing_or_new=f"""CASE
            WHEN firsttransactiondate IS NULL THEN 'Unknown'
            WHEN {year_to_date(as_of).holds("firsttransactiondate")} THEN 'New'
            ELSE 'Existing'
        END""",
        is_first_trading_month="IF(period_start = first_month, 'Yes', 'No')",
    )
    total_exprs = {
        name: cast_as_total(weighted_sum(name))
        for name in lines.columns
        if name in STATEMENT_AMOUNTS
    }
    return summarise_packed(
        enriched_lines,
        REPORT_KEYS,
        transaction_count="sum(transaction_count * weight)",
        **total_exprs,
    )


def _load_manual_entries(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    source_args = (inputs.spark, inputs.data_dir)
    return adjustments.manual_adjustments_pivot(
        *source_args
    ), adjustments.non_sale_scheme_fees(*source_args)


def _load_account_manager_inputs(
    inputs: Inputs,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        inputs.table("merchants"),
        inputs.table("business_history"),
        inputs.lookup("partner_channels"),
    )


def report_from_mart(mart: DataFrame, inputs: Inputs, as_of: date) -> DataFrame:
    """Build the revenue report from an existing daily mart, reading all other tables from ``inputs``."""
    lines = materialise(
        build_revenue_lines(
            finance.summarise_mart_by_month(mart), *_load_manual_entries(inputs)
        )
    )
    return build_revenue_report(
        lines, lines.filter("has_sales"), *_load_account_manager_inputs(inputs), as_of
    )


def build_report_from_postings(
    postings: DataFrame,
    inputs: Inputs,
    as_of: date,
    amount_columns: Sequence[str] = REPORT_AMOUNTS,
    months: Period | None = None,
) -> DataFrame:
    """Build the revenue report from the given postings, reading all other tables from ``inputs``.

    ``months`` limits the report to a period of whole months. Earlier postings are then used only to detect prior trading.
    """

    def build_lines(report_postings: DataFrame) -> DataFrame:
        return build_revenue_lines(
            finance.build_monthly_totals_from_inputs(report_postings, inputs),
            *_load_manual_entries(inputs),
            amount_columns,
        )

    if months is None:
        reused_dfs = [build_lines(postings)]
    else:
        reused_dfs = [
            build_lines(postings.filter(months.holds("postingtime"))).filter(
                months.holds("period_start")
            ),
            finance.flag_sales_by_month(
                postings.filter(f"postingtime < {literal(months.first)}")
            ),
        ]
    lines, *earlier_sales = run_concurrently(inputs.spark, materialise, reused_dfs)
    sales_flags = union_by_name(
        [
            project(
                lines, "period_start", "bid", "has_sales", is_positive="turnover > 0"
            ),
            *earlier_sales,
        ]
    )
    return build_revenue_report(
        lines,
        finance.find_trading_months(postings, sales_flags, inputs),
        *_load_account_manager_inputs(inputs),
        as_of,
    )


def combined_revenue_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the revenue report's line items, each with its source and profit measures."""
    inputs = Inputs(spark, data_dir)
    monthly_totals = finance.build_monthly_totals_from_inputs(
        inputs.table("postings"), inputs
    )
    return build_revenue_lines(monthly_totals, *_load_manual_entries(inputs)).drop(
        "has_sales"
    )


def revenue_account_managers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List the account managers credited for each business and month."""
    inputs = Inputs(spark, data_dir)
    posting_months = project(
        inputs.table("postings"),
        period_start=month_start("postingtime"),
        bid="businessid",
    )
    months = union_by_name(
        project(df, "period_start", "bid")
        for df in (posting_months, *_load_manual_entries(inputs))
    ).distinct()
    manager_assignments = expand_duplicates(
        with_account_managers(months, *_load_account_manager_inputs(inputs), as_of),
        "weight",
    )
    return project(
        manager_assignments,
        "period_start",
        "bid",
        "channel2",
        "merchant_account_manager",
        "partner_account_manager",
    )


def combined_revenue_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report revenue and profit per month and business, with channel, account managers and new/existing status."""
    inputs = Inputs(spark, data_dir)
    return build_report_from_postings(inputs.table("postings"), inputs, as_of)


def revenue_statement(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the revenue report as a profit and loss statement, itemising every product revenue and cost."""
    inputs = Inputs(spark, data_dir)
    return build_report_from_postings(
        inputs.table("postings"), inputs, as_of, STATEMENT_AMOUNTS
    )


def combined_revenue_ytd(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the year-to-date revenue report. The first trading month is still determined from the full history."""
    inputs = Inputs(spark, data_dir)
    return build_report_from_postings(
        inputs.table("postings"), inputs, as_of, months=year_to_date(as_of)
    )
