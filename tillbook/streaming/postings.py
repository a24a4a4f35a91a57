"""Maintain two tables from the postings stream: daily turnover per business and latest state per transaction."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import is_in
from tillbook.functions.money import cast_as_total, or_zero
from tillbook.functions.payments import IS_TURNOVER, LATEST_POSTING_ORDER
from tillbook.functions.periods import to_date, month_start
from tillbook.operators.columns import project, union_by_name, summarise
from tillbook.operators.joins import skew_join
from tillbook.operators.latest import get_latest_per_key
from tillbook.sources.inputs import Inputs
from tillbook.storage.files import work_folder
from tillbook.storage.mutable import (
    PARTITION,
    MutableTable,
    rebalance_by_partition,
    get_partition_values,
)
from tillbook.storage.scratch import write_parquet
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.runner import consume, filter_to_incoming_keys

TURNOVER_TABLE = "daily_turnover"
COUNTED_SALES_TABLE = "daily_turnover_sales"
LATEST_TABLE = "latest_postings"
LATEST_CHANGES_TABLE = "latest_postings_changes"

# Maximum number of batches staged in the changes table before they are merged into the latest postings table.
MAX_PENDING_BATCHES = 32

_STATE_COLUMNS = (
    "transactionid",
    "datalakeid",
    "postingtime",
    "transactiontype",
    "transactionstatus",
    "transactionamountgbp",
)


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    return summarise(
        rows,
        ["businessid", "posting_date", PARTITION],
        transaction_count="sum(transaction_count)",
        turnover=cast_as_total("sum(turnover)"),
        revenue=cast_as_total("sum(revenue)"),
    )


def extract_settled_sales(postings: DataFrame) -> DataFrame:
    """Select the postings that count as turnover, with each one's contribution to the daily totals."""
    return project(
        postings.filter(IS_TURNOVER),
        "datalakeid",
        "businessid",
        posting_date=to_date("postingtime"),
        transaction_count="1L",
        turnover=or_zero("transactionamountgbp"),
        revenue=or_zero("totalrevenuegbp"),
        **{PARTITION: month_start("postingtime")},
    )


def add_turnover(batch: DataFrame, number: int, warehouse: Warehouse) -> None:
    """Deduplicate ``extract_settled_sales`` rows within and across batches, and add them to the daily totals.

    Duplicate postings share a timestamp, so only the batch's month partitions are scanned for them.
    """
    totals_table = MutableTable(warehouse, TURNOVER_TABLE)

    def write_counted_sales(rows: DataFrame) -> DataFrame:
        return warehouse.put(
            COUNTED_SALES_TABLE, rebalance_by_partition(rows), PARTITION, batch=number
        )

    if not totals_table.exists:
        totals_table.replace(
            _aggregate_daily_totals(write_counted_sales(batch.distinct())), batch=number
        )
        return
    with work_folder(warehouse.root, TURNOVER_TABLE, number) as work_dir:
        if totals_table.notes["batch"] >= number:
            return
        sales = write_parquet(batch.distinct(), work_dir / "sales")
        if months := get_partition_values(sales):
            partition_filter = is_in(PARTITION, months)
            counted_sales = warehouse.read(
                COUNTED_SALES_TABLE,
                f"datalakeid bigint, batch bigint, {PARTITION} date",
            )
            duplicates = filter_to_incoming_keys(
                counted_sales.filter(f"batch < {number} AND {partition_filter}"),
                sales,
                "datalakeid",
            )
            new_sales = write_counted_sales(
                sales.join(duplicates, "datalakeid", "left_anti")
            )
            totals_table.replace(
                _aggregate_daily_totals(
                    union_by_name(
                        [totals_table.read().filter(partition_filter), new_sales]
                    )
                ),
                partition_filter,
                batch=number,
            )


def extract_transaction_states(postings: DataFrame) -> DataFrame:
    """Select the transaction state recorded by each posting that has a transaction ID."""
    return project(
        postings.filter("transactionid IS NOT NULL"),
        *_STATE_COLUMNS,
        **{PARTITION: month_start("postingtime")},
    )


def _newest(*states: DataFrame) -> DataFrame:
    return get_latest_per_key(
        union_by_name(states), ["transactionid"], LATEST_POSTING_ORDER
    )


def _read_pending_changes(warehouse: Warehouse, table: MutableTable) -> list[DataFrame]:
    """Return the unmerged changes as a single-element list, or an empty list if there are none."""
    pending_count = warehouse.journal(LATEST_CHANGES_TABLE).entry.get("pending", 0)
    if not pending_count:
        return []
    return [
        warehouse.read(LATEST_CHANGES_TABLE, table.read().schema)
        .filter(f"slot <= {pending_count}")
        .drop("slot")
    ]


def merge_latest(batch: DataFrame, number: int, warehouse: Warehouse) -> None:
    """Upsert a batch of ``extract_transaction_states`` rows, keeping the existing posting where it is newer.

    A transaction's previous state can be in any month partition, so finding it means scanning them all. Each
    batch therefore stages its latest row per transaction in the changes table, and many batches are merged
    in a single lookup. The merge is idempotent.
    """
    table = MutableTable(warehouse, LATEST_TABLE)
    journal = warehouse.journal(LATEST_CHANGES_TABLE)
    slot = journal.entry.get("pending", 0) + 1
    if not table.exists:
        table.replace(_newest(batch))
    elif slot <= MAX_PENDING_BATCHES:
        warehouse.put(LATEST_CHANGES_TABLE, _newest(batch), slot=slot)
        journal.record(pending=slot)
    else:
        with work_folder(warehouse.root, LATEST_TABLE, number) as work_dir:
            incoming = write_parquet(
                _newest(batch, *_read_pending_changes(warehouse, table)),
                work_dir / "arrived",
            )
            existing = write_parquet(
                filter_to_incoming_keys(table.read(), incoming, "transactionid"),
                work_dir / "stored",
            )
            table.upsert(
                _newest(incoming, existing),
                ["transactionid"],
                get_partition_values(union_by_name([incoming, existing])),
            )
        journal.record(pending=0)


def read_latest(warehouse: Warehouse) -> DataFrame:
    """Return the latest posting per transaction, merging pending changes with the stored table on read."""
    table = MutableTable(warehouse, LATEST_TABLE)
    rows = table.read()
    for changes in _read_pending_changes(warehouse, table):
        matched, unmatched = (
            skew_join(rows, changes, "transactionid", how)
            for how in ("left_semi", "left_anti")
        )
        rows = union_by_name([unmatched, _newest(matched, changes)])
    return rows.drop(PARTITION)


def stream_daily_turnover(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process the postings stream and return the settled sale count, turnover and revenue per business and day."""
    warehouse = Warehouse(spark, warehouse_dir)
    consume(
        extract_settled_sales(Inputs(spark, data_dir).stream("postings")),
        warehouse,
        TURNOVER_TABLE,
        add_turnover,
        every,
    )
    return MutableTable(warehouse, TURNOVER_TABLE).read().drop(PARTITION)


def stream_latest_postings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process the postings stream and return the latest posting per transaction."""
    warehouse = Warehouse(spark, warehouse_dir)
    consume(
        extract_transaction_states(Inputs(spark, data_dir).stream("postings")),
        warehouse,
        LATEST_TABLE,
        merge_latest,
        every,
    )
    return read_latest(warehouse)
