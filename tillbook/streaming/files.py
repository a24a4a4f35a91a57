"""Streaming file and mail ingestion. Each stream shares a file register with its batch job, so runs can alternate."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.loading.clearing import CLEARING_LOAD, RUN_TOTALS, TOTAL_KEYS
from tillbook.loading.ingest import FileLoad
from tillbook.loading.mail import MAIL_LOAD, MESSAGES, REJECT_LOAD
from tillbook.loading.settlement import SETTLEMENT_LOAD
from tillbook.loading.sheets import (
    APPLICATION_LOAD,
    MASTERCARD_FEE_LOAD,
    PHASE_LOAD,
    VISA_FEE_LOAD,
)
from tillbook.operators.columns import summarise
from tillbook.sources.deliveries import stream_folder
from tillbook.sources.inputs import MAX_BATCH_BYTES, Inputs
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.runner import BatchHandler, consume

DAILY_TOTALS_TABLE = "clearing_daily_totals"

# The loads to run for each feed.
FEED_LOADS = {
    "clearing": (CLEARING_LOAD,),
    "settlement_upload": (SETTLEMENT_LOAD,),
    "settlement_mail": (SETTLEMENT_LOAD, MAIL_LOAD),
    "reject_mail": (REJECT_LOAD, MAIL_LOAD),
    "visa_fees": (VISA_FEE_LOAD,),
    "mastercard_fees": (MASTERCARD_FEE_LOAD,),
    "onboarding": (APPLICATION_LOAD, PHASE_LOAD),
}


def make_load_handler(*loads: FileLoad) -> BatchHandler:
    """Create a handler that runs the given loads on each batch of delivered files."""

    def handle_batch(batch: DataFrame, number: int, warehouse: Warehouse) -> None:
        for load in loads:
            load.run(batch, warehouse)

    return handle_batch


def add_clearing_files(batch: DataFrame, number: int, warehouse: Warehouse) -> None:
    """Load the batch's new clearing files and recompute the daily totals from the small per-run aggregates."""
    CLEARING_LOAD.run(batch, warehouse)
    sum_exprs = {name: f"sum({name})" for name in ("record_count", "amount", "fee")}
    warehouse.replace(
        DAILY_TOTALS_TABLE,
        summarise(CLEARING_LOAD.loaded(warehouse, RUN_TOTALS), TOTAL_KEYS, **sum_exprs),
    )


def stream_clearing_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load clearing files as they land, and return the totals per settlement day, currency and fee code."""
    warehouse = Warehouse(spark, warehouse_dir)
    file_stream = CLEARING_LOAD.offered(Inputs(spark, data_dir).stream("landed_files"))
    consume(file_stream, warehouse, DAILY_TOTALS_TABLE, add_clearing_files, every)
    return warehouse.read(DAILY_TOTALS_TABLE)


def stream_mail_messages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load card scheme emails as they land, and return the message table."""
    warehouse = Warehouse(spark, warehouse_dir)
    file_stream = MAIL_LOAD.offered(Inputs(spark, data_dir).stream("landed_files"))
    consume(file_stream, warehouse, MESSAGES, make_load_handler(MAIL_LOAD), every)
    return MAIL_LOAD.loaded(warehouse, MESSAGES).drop("load_run")


def load_drop_folder(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    warehouse_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Load a feed's raw files as they land in a drop folder, and return the register of loaded files.

    Here ``data_dir`` is the drop folder itself, not a directory of input tables.
    """
    if feed not in FEED_LOADS:
        raise ValueError(f"unknown feed {feed!r}; known are {', '.join(FEED_LOADS)}")
    warehouse = Warehouse(spark, warehouse_dir)
    loads = FEED_LOADS[feed]
    file_stream = stream_folder(
        spark, data_dir, feed, maxBytesPerTrigger=str(MAX_BATCH_BYTES)
    )
    consume(file_stream, warehouse, f"{feed}_folder", make_load_handler(*loads), every)
    return loads[0].loaded(warehouse, loads[0].register)
