"""Daily snapshots of each merchant's managers. The source only has current state, so this log is the only history."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import AS_OF
from tillbook.functions.literals import literal
from tillbook.operators.columns import project
from tillbook.sources.inputs import Inputs
from tillbook.sources.schemas import SCHEMAS
from tillbook.storage.csv_files import round_trip_csv
from tillbook.storage.files import work_folder
from tillbook.storage.warehouse import Warehouse

LOG = "manager_snapshots"
ARCHIVE = "manager_snapshots_archive"
SNAPSHOT_TIME = time(1)

_SNAPSHOT_COLUMNS = (
    "merchant_name",
    "partner_manager_name",
    "partner_manager_name_secondary",
)


def read_log(warehouse: Warehouse) -> DataFrame:
    """Read the full snapshot log, including each row's ``snapshot`` id."""
    return warehouse.read(LOG, f"{SCHEMAS['manager_snapshots']}, snapshot bigint")


def _get_max_id(warehouse: Warehouse) -> int:
    return (
        read_log(warehouse).selectExpr("coalesce(max(id), 0)").first()[0]
        if warehouse.folder(LOG).exists()
        else 0
    )


def take_snapshot(
    merchants: DataFrame, warehouse: Warehouse, taken_at: datetime
) -> None:
    """Stage the merchants' managers as CSV, append them to the log and archive the CSV.

    This is idempotent: the CSV is archived last and serves as the snapshot's completion marker.
    """
    filename = f"{taken_at:%Y%m%dT%H%M%S}.csv"
    archive_path = warehouse.folder(ARCHIVE) / filename
    snapshot_id = int(f"{taken_at:%Y%m%d%H%M%S}")
    audit_columns = (
        f"{literal(taken_at)} AS loaded_at",
        f"{literal(filename)} AS filename",
    )
    with work_folder(warehouse.root, LOG, snapshot_id) as staging_dir:
        if archive_path.exists():
            return
        staged_df = round_trip_csv(
            merchants.selectExpr(
                *audit_columns, "merchant_id AS bid", *_SNAPSHOT_COLUMNS
            ),
            staging_dir / filename,
        )
        snapshot_df = project(
            staged_df,
            *staged_df.columns,
            id=f"{_get_max_id(warehouse) + 1} + monotonically_increasing_id()",
        )
        warehouse.put(LOG, snapshot_df, snapshot=snapshot_id)
        (staging_dir / filename).move_to(archive_path)


def append_manager_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    at: time = SNAPSHOT_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Append a snapshot for the given date and time and return the full snapshot log."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.put_once(LOG, inputs.table("manager_snapshots"), snapshot=0)
    take_snapshot(inputs.table("merchants"), warehouse, datetime.combine(as_of, at))
    return read_log(warehouse).drop("id", "snapshot")
