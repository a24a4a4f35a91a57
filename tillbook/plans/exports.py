"""Outbound CSV exports: case extracts for merchants and daily files for a partner.

Each job reads back the files it wrote and returns them as a DataFrame.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import AS_OF
from tillbook.functions.literals import literal
from tillbook.functions.periods import Period, days_before, year_to_date
from tillbook.operators.columns import derive, project
from tillbook.plans import cases
from tillbook.plans.direct import direct_daily_transactions
from tillbook.sources.inputs import Inputs
from tillbook.storage.csv_files import read_csv, round_trip_csv, write_csv
from tillbook.storage.files import Location, work_folder
from tillbook.storage.scratch import resolve_output_folder

_SALE_COLUMNS = ("sale_amount", "sale_time")
CHARGEBACK_EXTRACT = (
    *cases.CHARGEBACK_CASE_KEYS,
    "chargeback_reference",
    *_SALE_COLUMNS,
    "chargeback_time",
    "cust_email",
    "status",
)
DISPUTE_EXTRACT = (
    *cases.DISPUTE_CASE_KEYS,
    "dispute_reference",
    *_SALE_COLUMNS,
    "dispute_time",
    "reason",
    "cust_email",
    "status",
)

# Re-export the last week of daily files to pick up late-arriving postings.
EXPORT_LOOKBACK_DAYS = 7


def export_cases(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    folder: Location,
    sales_period: Period,
    store: str | None = None,
) -> DataFrame:
    """Overwrite a case extract, optionally filtered to one store, sorted by store and the ``order_by`` timestamp.

    Reading the files in name order preserves the sort order. A large store may span several files.
    """
    store_filter = (
        "mid IS NOT NULL" if store is None else f"mid = {literal(str(store))}"
    )
    extract = project(
        df.filter(f"{store_filter} AND {sales_period.holds('sale_time')}"), *columns
    )
    return round_trip_csv(extract.orderBy("mid", order_by), folder)


def export_days(
    report: DataFrame, day_column: str, period: Period, folder: Location, prefix: str
) -> DataFrame:
    """Write one ``<prefix>_<day>.csv`` file per day in the period, leaving other days' files untouched.

    Files are staged and renamed only once complete. A day without rows produces a header-only file.
    """
    period_rows = derive(report.filter(period.holds(day_column)), day=day_column)
    files = []
    with work_folder(
        folder, prefix, int(f"{period.first:%Y%m%d}{period.last:%Y%m%d}")
    ) as staging_dir:
        write_csv(
            period_rows.repartition("day"), staging_dir, "day", maxRecordsPerFile="0"
        )
        for day in period.days():
            staged_file = (staging_dir / f"day={day}").last_match("part-*.csv")
            if staged_file is None:
                staged_file = staging_dir / f"{day}.csv"
                staged_file.write_text(",".join(report.columns) + "\n")
            files.append(folder / f"{prefix}_{day}.csv")
            staged_file.move_to(files[-1], overwrite=True)
    return read_csv(report.schema, *files)


def _get_sales_period(start_date: date | None, as_of: date) -> Period:
    return Period(start_date) if start_date else year_to_date(as_of)


def _read_disputes(inputs: Inputs, fraud: bool) -> DataFrame:
    disputed_auths = cases.with_reason(
        inputs.table("authorisations"), inputs.lookup("reason_codes"), fraud
    )
    return cases.build_dispute_cases(inputs.table("ledger_events"), disputed_auths)


def export_chargeback_cases(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    start_date: date | None = None,
    store: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export chargebacks on sales since ``start_date`` (default: year to date)."""
    chargebacks = cases.read_chargeback_cases(Inputs(spark, data_dir)).filter(
        "chargeback_noted"
    )
    with_status = cases.with_chargeback_status(chargebacks, as_of)
    folder = resolve_output_folder(spark, output_dir, "exports") / "chargeback_cases"
    return export_cases(
        with_status,
        CHARGEBACK_EXTRACT,
        "sale_time",
        folder,
        _get_sales_period(start_date, as_of),
        store,
    )


def export_allocation_cases(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    start_date: date | None = None,
    store: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export fraud disputes on sales since ``start_date`` (default: year to date)."""
    with_status = cases.judge_by_reversal(
        _read_disputes(Inputs(spark, data_dir), fraud=True), as_of
    )
    folder = resolve_output_folder(spark, output_dir, "exports") / "allocation_cases"
    return export_cases(
        with_status,
        DISPUTE_EXTRACT,
        "dispute_time",
        folder,
        _get_sales_period(start_date, as_of),
        store,
    )


def export_collaboration_cases(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    start_date: date | None = None,
    store: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export non-fraud disputes on sales since ``start_date`` (default: year to date)."""
    with_status = cases.judge_by_collaboration(
        _read_disputes(Inputs(spark, data_dir), fraud=False), as_of
    )
    folder = resolve_output_folder(spark, output_dir, "exports") / "collaboration_cases"
    return export_cases(
        with_status,
        DISPUTE_EXTRACT,
        "sale_time",
        folder,
        _get_sales_period(start_date, as_of),
        store,
    )


def export_direct_transactions_day(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    day: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export direct transactions for ``day`` (default: each of the last seven days), as one CSV file per day."""
    period = Period(day, day) if day else days_before(as_of, EXPORT_LOOKBACK_DAYS)
    report = direct_daily_transactions(spark, data_dir)
    return export_days(
        report,
        "transaction_date",
        period,
        resolve_output_folder(spark, output_dir, "exports"),
        "transactions",
    )
