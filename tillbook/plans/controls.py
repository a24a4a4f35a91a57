"""Controls on the latest state of each payment: ledger reconciliation and dispute ratio monitoring."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import is_in, is_in_ignore_case
from tillbook.functions.money import cast_as_total, or_zero
from tillbook.functions.payments import (
    LATEST_POSTING_ORDER,
    REFUND_EVENT,
    SALE_EVENT,
    SALE_TYPES,
    is_settled,
)
from tillbook.functions.periods import month_start
from tillbook.operators.columns import derive, project, summarise
from tillbook.operators.latest import get_latest_per_key
from tillbook.sources.inputs import Inputs

# Card schemes monitor businesses whose dispute-to-sale ratio exceeds 1%.
DISPUTE_LIMIT_BASIS_POINTS = 100


def _get_latest_postings(postings: DataFrame, *columns: str) -> DataFrame:
    states = project(
        postings,
        "transactionid",
        *LATEST_POSTING_ORDER,
        "transactiontype",
        "transactionstatus",
        *columns,
    )
    return get_latest_per_key(
        states.filter("transactionid IS NOT NULL"),
        ["transactionid"],
        LATEST_POSTING_ORDER,
    )


def reconcile_with_ledger(postings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the reconciliation ``outcome`` for each payment settled in the postings or booked in the ledger.

    Refunds are negative on both sides. Each side is reduced to one row per payment before the join.
    """
    settled = project(
        _get_latest_postings(postings, "transactionamount").filter(
            is_settled((*SALE_TYPES, "Refund"))
        ),
        "transactionid",
        "datalakeid",
        lake_amount="IF(lower(transactiontype) = 'refund', -transactionamount, transactionamount)",
    )
    events = ledger.filter(
        f"{is_in('event_type_id', (SALE_EVENT, REFUND_EVENT))} AND external_ref IS NOT NULL"
    )
    ledger_totals = summarise(
        derive(events, transactionid="external_ref"),
        ["transactionid"],
        ledger_count="count(*)",
        ledger_amount=cast_as_total(
            f"sum(amount_minor_units * IF(event_type_id = {REFUND_EVENT}, -0.01, 0.01))"
        ),
    )
    return derive(
        settled.join(ledger_totals, "transactionid", "full"),
        ledger_count=or_zero("ledger_count"),
        outcome="""CASE
            WHEN datalakeid IS NULL THEN 'LEDGER_ONLY'
            WHEN ledger_count IS NULL THEN 'LAKE_ONLY'
            WHEN ledger_count > 1 THEN 'BOOKED_AGAIN'
            WHEN lake_amount IS NULL OR ledger_amount IS NULL THEN 'NO_AMOUNT'
            WHEN lake_amount != ledger_amount THEN 'AMOUNT_DIFFERS'
            ELSE 'MATCHED'
        END""",
    )


def compute_dispute_ratios(
    postings: DataFrame, limit_basis_points: int = DISPUTE_LIMIT_BASIS_POINTS
) -> DataFrame:
    """Aggregate sales and disputes per business, scheme and month, and count consecutive months over the limit."""
    is_sale = is_settled(SALE_TYPES)
    is_dispute = is_in_ignore_case("transactiontype", ("Chargeback", "Dispute"))
    latest_postings = _get_latest_postings(
        postings, "businessid", "scheme", "transactionamountgbp"
    )
    sales_and_disputes = latest_postings.filter(f"({is_sale}) OR {is_dispute}")
    monthly = summarise(
        derive(
            sales_and_disputes,
            scheme="lower(scheme)",
            period_start=month_start("postingtime"),
        ),
        ["businessid", "scheme", "period_start"],
        sale_count=f"count_if({is_sale})",
        turnover=cast_as_total(
            or_zero(f"sum(transactionamountgbp) FILTER (WHERE {is_sale})")
        ),
        dispute_count=f"count_if({is_dispute})",
        disputed_amount=cast_as_total(
            or_zero(f"sum(transactionamountgbp) FILTER (WHERE {is_dispute})")
        ),
    )
    ratios = derive(
        monthly,
        dispute_ratio="try_divide(dispute_count, sale_count)",
        is_over=f"dispute_count * 10000 > sale_count * {limit_basis_points}",
    )

    def row_number_expr(*keys: str) -> str:
        return f"row_number() OVER (PARTITION BY businessid, scheme, {', '.join(keys)} ORDER BY period_start)"

    # Gaps and islands: the month index minus the row number is constant across consecutive months.
    runs = derive(
        ratios,
        run=f"12 * year(period_start) + month(period_start) - {row_number_expr('is_over')}",
    )
    return derive(
        runs, months_over_limit=f"IF(is_over, {row_number_expr('is_over', 'run')}, 0)"
    ).drop("is_over", "run")


def reconcile_ledger_with_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each payment between the ledger (used for case reports) and the postings (used for revenue)."""
    inputs = Inputs(spark, data_dir)
    return reconcile_with_ledger(
        inputs.table("postings"), inputs.table("ledger_events")
    )


def merchant_dispute_ratios(
    spark: SparkSession,
    data_dir: str,
    limit_basis_points: int = DISPUTE_LIMIT_BASIS_POINTS,
) -> DataFrame:
    """Report each business's monthly dispute ratio and its consecutive months over the limit."""
    return compute_dispute_ratios(
        Inputs(spark, data_dir).table("postings"), limit_basis_points
    )
