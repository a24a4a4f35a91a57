"""Manual finance inputs to the revenue report: adjustments and historical scheme fees."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import literal, is_in_ignore_case
from tillbook.functions.money import cast_as_total, or_zero
from tillbook.functions.periods import month_start
from tillbook.operators.columns import derive, project, summarise
from tillbook.operators.latest import get_latest_batch
from tillbook.sources.inputs import Inputs
from tillbook.sources.sheets import read_sheet_records

# Maps each measure to the column to sum, followed by the adjustment types to include.
PRODUCT_REVENUES = {
    "gateway_revenue": ("revenue", "gateway"),
    "pci_revenue": ("revenue", "pci"),
    "account_updater_revenue": ("revenue", "account_updater"),
    "fx_revenue": ("revenue", "fx"),
    "manual_early_settlement_revenue": ("revenue", "manual_early_settlement"),
    "remittance_revenue": ("revenue", "remittance"),
    "manual_adjustment_revenue": ("revenue", "manual_adjustment"),
    "three_ds_revenue": ("revenue", "3ds"),
}
MEASURES = {
    **PRODUCT_REVENUES,
    "partner_commission": ("revenue", "partner_commission"),
    "sales_commission": ("revenue", "sales_commission"),
    "interchange_adjustment": ("revenue", "interchange_adjustment"),
    "scheme_fee_adjustment": ("revenue", "scheme_fee_adjustment"),
    "fx_cost": ("cos", "fx"),
    "remittance_cost": ("cos", "remittance"),
    "manual_adjustment_cost": ("cos", "manual_adjustment"),
    "three_ds_cost": ("cos", "3ds"),
    "value_allocated_scheme_fee": ("cos", "value_allocated_scheme_fee"),
    "value_allocated_interchange": ("cos", "value_allocated_interchange"),
    "third_party_gateway_cost": (
        "cos",
        "third_party_gateway_cost",
        "third_party_gateway_cost_adjustment",
    ),
}

NON_SALE_FEE_COMMENT = "Non Sale Scheme Fees"


def get_current_adjustments(adjustments: DataFrame) -> DataFrame:
    """Return the latest upload per period. Each upload is a full monthly snapshot that supersedes earlier ones."""
    latest_batch = get_latest_batch(adjustments, ["period"], "created_at")
    return project(
        latest_batch, "period", "created_at", "type", "bid", "comment", "revenue", "cos"
    )


def pivot_by_type(adjustments: DataFrame) -> DataFrame:
    """Pivot to one row per month, business and comment, with one column per measure. Skip rows without an amount."""
    entries = derive(
        adjustments.filter("revenue != 0 OR cos != 0"),
        period_start=month_start("period"),
    )
    aggregations = {
        name: cast_as_total(
            or_zero(
                f"sum({amount_column}) FILTER (WHERE {is_in_ignore_case('type', types)})"
            )
        )
        for name, (amount_column, *types) in MEASURES.items()
    }
    return summarise(entries, ["period_start", "bid", "comment"], **aggregations)


def compute_monthly_scheme_fees(records: DataFrame) -> DataFrame:
    """Derive the month start date and total fee (percentage plus fixed) for each non-sale fee sheet record."""
    return project(
        records,
        "path",
        "line_no",
        period_start="IF(year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12, make_date(year, month, 1), NULL)",
        bid="merchant_id",
        scheme_fee=cast_as_total("scheme_amount_fee_percent + fee_fixed"),
        comment=literal(NON_SALE_FEE_COMMENT),
    )


def latest_manual_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the manual adjustments from each period's latest upload."""
    return get_current_adjustments(Inputs(spark, data_dir).table("adjustments"))


def manual_adjustments_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the current adjustments into the revenue report's columns."""
    return pivot_by_type(latest_manual_adjustments(spark, data_dir))


def non_sale_scheme_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scheme fees that predate fee data in the postings, by month and business."""
    return compute_monthly_scheme_fees(
        read_sheet_records(Inputs(spark, data_dir), "non_sale_fees")
    )
