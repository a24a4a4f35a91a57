"""Load settlement reports into one table per report type.

The upload and email jobs share the target tables and the registry of loaded files, so it doesn't
matter which job processes a file first.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import literal
from tillbook.functions.text import matches
from tillbook.loading.ingest import FileLoad, Staging
from tillbook.operators.columns import derive, project, union_by_name, summarise
from tillbook.sources import settlement
from tillbook.sources.delimited import get_parse_errors
from tillbook.sources.deliveries import read_folder
from tillbook.sources.inputs import Inputs
from tillbook.storage.warehouse import Warehouse

TABLES = {
    report: f"settlement_{report.lower().replace('-', '_')}"
    for report in settlement.REPORTS
}
QUARANTINE = "settlement_quarantine"

# Upload path patterns for each settlement agent. Other files in their folders are not daily reports.
UPLOAD_PATTERNS = (
    r"agent_a/upload/EP747_\d{8}\.txt",
    r"agent_b/upload/EP747-INT-\d{6}\.TXT",
    r"agent_b/upload/EP747-EU-INT-\d{6}\.TXT",
)
IS_DAILY_REPORT = matches("path", "|".join(UPLOAD_PATTERNS))


def _decode(files: DataFrame, staging: Staging) -> dict[str, DataFrame]:
    records = staging.hold(
        "records",
        settlement.decode_records(staging.spread(files, "path", "lines_before")),
    )
    tables = {
        table: derive(
            settlement.build_report_table(records, report), loaded_at="localtimestamp()"
        )
        for report, table in TABLES.items()
    }
    return {**tables, QUARANTINE: get_parse_errors(records, "report_id")}


SETTLEMENT_LOAD = FileLoad(
    "settlement", settlement.FEEDS, _decode, units=settlement.report_pieces
)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the record count and credit and debit totals per file, report type and load run."""
    columns = ("path", "load_run", "credit_amount", "debit_amount")
    records = union_by_name(
        project(
            SETTLEMENT_LOAD.loaded(warehouse, table),
            *columns,
            report_id=literal(report),
        )
        for report, table in TABLES.items()
    )
    return summarise(
        records,
        ["path", "report_id", "load_run"],
        record_count="count(*)",
        credits="sum(credit_amount)",
        debits="sum(debit_amount)",
    )


def _read_loaded_reports(warehouse: Warehouse, reports: list[str]) -> DataFrame:
    return union_by_name(
        SETTLEMENT_LOAD.loaded(warehouse, TABLES[report]) for report in reports
    ).drop("load_run", "loaded_at")


def load_settlement_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all new settlement files and return the VSS-110 summary report records."""
    return _read_loaded_reports(
        SETTLEMENT_LOAD.run_on_landed_files(spark, data_dir, warehouse_dir),
        [settlement.SUMMARY_REPORT],
    )


def load_settlement_details(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all new settlement files and return the value, fee and charge report records."""
    detail_reports = [
        report for report in settlement.REPORTS if report != settlement.SUMMARY_REPORT
    ]
    return _read_loaded_reports(
        SETTLEMENT_LOAD.run_on_landed_files(spark, data_dir, warehouse_dir),
        detail_reports,
    )


def import_settlement_uploads(
    spark: SparkSession,
    data_dir: str,
    upload_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the daily files that match the agents' path patterns and return their control totals.

    Files are read recursively from ``upload_dir`` if it is given, otherwise from the landed files.
    """
    feed = settlement.UPLOAD_FEED
    uploads = (
        read_folder(spark, upload_dir, feed)
        if upload_dir
        else Inputs(spark, data_dir).deliveries(feed)
    )
    warehouse = Warehouse(spark, warehouse_dir)
    SETTLEMENT_LOAD.run(uploads.filter(IS_DAILY_REPORT), warehouse)
    return compute_control_totals(warehouse).filter(IS_DAILY_REPORT).drop("load_run")
