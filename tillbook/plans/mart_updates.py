"""Incremental updates to the stored daily mart, rebuilding only the partitions with new or late-arriving postings."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import literal, is_in
from tillbook.functions.periods import Period, to_date
from tillbook.operators.columns import derive, project, summarise
from tillbook.plans.finance import build_daily_mart_from_inputs
from tillbook.sources.inputs import Inputs
from tillbook.storage.mutable import PARTITION, MutableTable
from tillbook.storage.warehouse import Warehouse

MART = "financial_mart"


def _count_postings_per_day(postings: DataFrame, condition: str) -> dict[str, int]:
    posting_dates = project(
        postings.filter(condition), day=f"string({to_date('postingtime')})"
    )
    return dict(summarise(posting_dates, ["day"], postings="count(*)").collect())


def update_mart(postings: DataFrame, inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Rebuild the date partitions that have unprocessed postings, and return the stored mart.

    Each run stores the maximum ``recorded_at`` as a watermark. More postings may arrive with that same timestamp,
    so it also stores the per-day counts at the watermark. Rows are tagged with the ``load_run`` that built them.
    """
    mart = MutableTable(warehouse, MART)
    watermark, watermark_counts = mart.notes.get("seen_until"), mart.notes.get(
        "at_edge", {}
    )
    watermark_filter = (
        f"recorded_at >= {literal(datetime.fromisoformat(watermark))}"
        if watermark
        else "true"
    )
    new_watermark = (
        postings.filter(watermark_filter).selectExpr("max(recorded_at)").first()[0]
    )
    recent_counts = _count_postings_per_day(postings, watermark_filter)
    changed_dates = sorted(
        date.fromisoformat(day)
        for day, count in recent_counts.items()
        if count != watermark_counts.get(day)
    )
    if changed_dates or not mart.exists:
        run_id = mart.notes.get("run", 0) + 1
        partition_filter = None
        watermark_counts = _count_postings_per_day(
            postings, f"recorded_at = {literal(new_watermark)}"
        )
        if mart.exists:
            # The range predicate lets the scan skip files.
            range_filter = Period(changed_dates[0], changed_dates[-1]).holds(
                "postingtime"
            )
            postings = postings.filter(
                f"{range_filter} AND {is_in(to_date('postingtime'), changed_dates)}"
            )
            partition_filter = is_in(PARTITION, changed_dates)
        updates = derive(
            build_daily_mart_from_inputs(postings, inputs),
            load_run=f"int({run_id})",
            **{PARTITION: "transactiondate"},
        )
        mart.replace(
            updates,
            partition_filter,
            run=run_id,
            seen_until=new_watermark and new_watermark.isoformat(),
            at_edge=watermark_counts,
        )
    return mart.read().drop(PARTITION)


def update_financial_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return the stored daily financial mart, with no cutoff for late-arriving postings."""
    inputs = Inputs(spark, data_dir)
    return update_mart(
        inputs.table("postings"), inputs, Warehouse(spark, warehouse_dir)
    )
