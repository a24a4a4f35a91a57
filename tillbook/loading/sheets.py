"""Load the CSV feeds: scheme invoices, manual adjustments and merchant onboarding.

Invalid records go to a quarantine table and the rest of the file is loaded. Source files are
archived in full, so the quarantine table only needs to store each invalid record's location.
"""

from collections.abc import Callable
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import AS_OF
from tillbook.functions.literals import literal
from tillbook.loading.ingest import FileLoad, Staging
from tillbook.operators.columns import derive
from tillbook.sources.delimited import get_parse_errors, filter_valid_records
from tillbook.sources.inputs import Inputs
from tillbook.sources.sheets import IS_SHEET, ONBOARDING_PHASES, SHEETS, decode_sheets
from tillbook.storage.warehouse import Warehouse

UPLOAD_TIME = time(9)


def make_sheet_load(
    table: str,
    feed: str,
    transform: Callable[[DataFrame, Staging], DataFrame] | None = None,
) -> FileLoad:
    """Build a load that writes a feed's valid records to ``table``, applying ``transform`` first if given."""

    def decode(files: DataFrame, staging: Staging) -> dict[str, DataFrame]:
        records = staging.hold("records", decode_sheets(files, feed))
        valid_df = (
            transform(filter_valid_records(records), staging)
            if transform
            else filter_valid_records(records)
        )
        return {
            table: valid_df,
            f"{table}_quarantine": get_parse_errors(records),
            f"{table}_archive": files,
        }

    return FileLoad(table, (feed,), decode, IS_SHEET)


def make_adjustment_load(created_at: datetime) -> FileLoad:
    """Build a load for one batch of adjustment sheets, which supersedes older batches for the periods it covers."""

    def add_created_at(records: DataFrame, staging: Staging) -> DataFrame:
        return records.selectExpr(
            f"{literal(created_at)} AS created_at", *SHEETS["adjustments"], "path"
        )

    return make_sheet_load("adjustments", "adjustments", add_created_at)


def seed_adjustments(inputs: Inputs, warehouse: Warehouse) -> None:
    """Seed the adjustments table with historical adjustments, which have no source file."""
    warehouse.put_once(
        "adjustments",
        derive(inputs.table("adjustments"), path="string(NULL)"),
        load_run=0,
    )


def trim_applications(records: DataFrame) -> DataFrame:
    """Trim the trailing spaces that the onboarding service adds to string columns."""
    string_columns = (
        name
        for name, data_type in SHEETS["onboarding"].items()
        if data_type == "string"
    )
    return derive(records, **{name: f"rtrim({name})" for name in string_columns})


def unpivot_phases(applications: DataFrame) -> DataFrame:
    """Unpivot to one row per application line and phase, dropping phases without a start time."""
    attributes = [
        name for name in SHEETS["onboarding"] if name not in ONBOARDING_PHASES
    ]
    phases = applications.unpivot(
        ["path", "line_no", *attributes], ONBOARDING_PHASES, "activity", "activity_time"
    )
    started_phases = phases.filter("activity_time IS NOT NULL")
    return started_phases.selectExpr(
        "path", "line_no", "activity", *attributes, "activity_time"
    )


def _stage_applications(records: DataFrame, staging: Staging) -> DataFrame:
    return staging.refill("onboarding_applications_staging", trim_applications(records))


def _stage_phases(records: DataFrame, staging: Staging) -> DataFrame:
    phases = staging.hold_as_csv("phases", unpivot_phases(trim_applications(records)))
    return staging.refill("onboarding_phases_staging", phases)


VISA_FEE_LOAD = make_sheet_load("visa_fees", "visa_fees")
MASTERCARD_FEE_LOAD = make_sheet_load("mastercard_fees", "mastercard_fees")
NON_SALE_FEE_LOAD = make_sheet_load("non_sale_fees", "non_sale_fees")
APPLICATION_LOAD = make_sheet_load(
    "onboarding_applications", "onboarding", _stage_applications
)
PHASE_LOAD = make_sheet_load("onboarding_phases", "onboarding", _stage_phases)


def _load(
    load: FileLoad, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    return load.loaded(
        load.run_on_landed_files(spark, data_dir, warehouse_dir), load.name
    ).drop("load_run")


def load_visa_fee_invoices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new Visa invoice sheets and return the table of invoice lines."""
    return _load(VISA_FEE_LOAD, spark, data_dir, warehouse_dir)


def load_mastercard_fee_invoices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new Mastercard invoice sheets and return the table of invoice lines."""
    return _load(MASTERCARD_FEE_LOAD, spark, data_dir, warehouse_dir)


def load_onboarding_applications(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new onboarding extracts and return the table of application lines."""
    return _load(APPLICATION_LOAD, spark, data_dir, warehouse_dir)


def load_onboarding_phases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new onboarding extracts and return the table of phases that each application has reached."""
    return _load(PHASE_LOAD, spark, data_dir, warehouse_dir)


def load_manual_adjustments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    at: time = UPLOAD_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Append finance's new sheets, timestamped with the given date and time, and return all adjustments."""
    warehouse = Warehouse(spark, warehouse_dir)
    load = make_adjustment_load(datetime.combine(as_of, at))
    seed_adjustments(Inputs(spark, data_dir), warehouse)
    return _load(load, spark, data_dir, warehouse.root.path).drop("path")
