"""Monthly merchant report of 3-D Secure payment attempts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import AS_OF
from tillbook.functions.literals import literal
from tillbook.functions.periods import DAY, Period, previous_month
from tillbook.operators.columns import derive, summarise
from tillbook.sources.inputs import Inputs

REPORT_KEYS = (
    "year",
    "month",
    "merchant_id",
    "store_id",
    "transactionid",
    "transactiontype",
    "auth_code",
    "auth_message",
    "protocolversion",
)


def count_three_ds_attempts(authorisations: DataFrame, period: Period) -> DataFrame:
    """Count the 3-D Secure attempts in the period by payment and outcome."""
    attempts = derive(
        authorisations.filter(
            f"protocolversion IS NOT NULL AND {period.holds('starttime')}"
        ),
        year="CAST(year(starttime) AS string)",
        month="lpad(CAST(month(starttime) AS string), 2, '0')",
    )
    return summarise(attempts, REPORT_KEYS, auth_count="count(transactionid)")


def three_ds_monthly_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, merchant: int | None = None
) -> DataFrame:
    """List the previous month's 3-D Secure attempts, optionally filtered to one merchant.

    This report excludes the last day of the month by definition; ``count_three_ds_attempts`` accepts any period.
    """
    authorisations = Inputs(spark, data_dir).table("authorisations")
    if merchant is not None:
        authorisations = authorisations.filter(f"merchant_id = {literal(merchant)}")
    month = previous_month(as_of)
    return count_three_ds_attempts(
        authorisations, Period(month.first, month.last - DAY)
    )
