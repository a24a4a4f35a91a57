"""Approximate distinct counts of active businesses, stores and transactions per scheme."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.payments import IS_SETTLED
from tillbook.functions.periods import month_start
from tillbook.operators.columns import project, summarise
from tillbook.sources.inputs import Inputs

# A sketch retains 2**14 hashes. It is exact up to that many distinct values, with about 0.8% error beyond that.
SKETCH_BITS = 14

DISTINCT_COUNT_COLUMNS = {
    "business_count": "businessid",
    "store_count": "mid",
    "transaction_count": "transactionid",
}


def estimate_activity(postings: DataFrame) -> DataFrame:
    """Estimate distinct counts over settled postings per scheme, at monthly and quarterly grain.

    Postings are scanned once and only sketches are shuffled; quarterly estimates merge the monthly
    sketches. A theta sketch retains the smallest hashes, so duplicates and row order do not
    affect the estimates.
    """
    settled = project(
        postings.filter(IS_SETTLED),
        "businessid",
        "mid",
        # Append a suffix so that empty strings, which the sketch would skip, are counted.
        transactionid="concat(transactionid, '.')",
        scheme="lower(scheme)",
        month=month_start("postingtime"),
    )
    sketches = {
        name: f"theta_sketch_agg({column}, {SKETCH_BITS})"
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    }
    monthly = summarise(settled, ["scheme", "month"], row_count="count(*)", **sketches)
    grain_expr = "stack(2, 'month', month, 'quarter', trunc(month, 'quarter')) AS (grain, period_start)"
    estimates = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS}))"
        for name in DISTINCT_COUNT_COLUMNS
    }
    return summarise(
        monthly.selectExpr("*", grain_expr),
        ["scheme", "grain", "period_start"],
        row_count="sum(row_count)",
        **estimates,
    )


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active businesses, stores and transactions per scheme, by month and by quarter."""
    return estimate_activity(Inputs(spark, data_dir).table("postings"))
