"""Track the current stage of each chargeback case from the ledger stream.

Few sales are ever charged back, so only the cases are upserted. Sales are appended to a table
partitioned by ID range, which is used to look up the sale for each case.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import is_in
from tillbook.functions.payments import CHARGEBACK_STAGES, SALE_EVENT
from tillbook.operators.columns import derive, project, union_by_name, summarise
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
from tillbook.streaming.runner import (
    consume,
    id_partition_expr,
    filter_to_incoming_keys,
)

CASES_TABLE = "chargeback_cases"
SALES_TABLE = "chargeback_sales"
SALES_PER_PARTITION = 100_000_000


def extract_sales_and_case_events(ledger: DataFrame) -> DataFrame:
    """Select sale and chargeback events from the ledger, adding the ``sale_id`` each one belongs to."""
    events = project(
        ledger.filter(
            is_in("event_type_id", (SALE_EVENT, *CHARGEBACK_STAGES.values()))
        ),
        *(
            "transaction_id",
            "event_type_id",
            "transaction_time",
            "source_ref",
            "amount_minor_units",
        ),
        sale_id=f"IF(event_type_id = {SALE_EVENT}, transaction_id, txn_first_id)",
    )
    return derive(
        events.filter("sale_id IS NOT NULL"),
        **{PARTITION: id_partition_expr("sale_id", SALES_PER_PARTITION)},
    )


def _events_to_cases(events: DataFrame) -> DataFrame:
    """Convert each chargeback event to a single-event case record."""
    return project(
        events.filter(f"event_type_id != {SALE_EVENT}"),
        "sale_id",
        PARTITION,
        event_count="1L",
        opened_at=f"IF(event_type_id = {CHARGEBACK_STAGES['chargeback']}, transaction_time, NULL)",
        last_event_type="event_type_id",
        last_event_time="transaction_time",
        last_event_id="transaction_id",
    )


def _merge_cases(cases: DataFrame) -> DataFrame:
    last_event_expr = "max(struct(last_event_time, last_event_id, last_event_type))"
    return summarise(
        cases,
        ["sale_id", PARTITION],
        event_count="sum(event_count)",
        opened_at="min(opened_at)",
        **{
            name: f"{last_event_expr}.{name}"
            for name in ("last_event_type", "last_event_time", "last_event_id")
        },
    )


def _filter_to_incoming_sales(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return existing rows whose ``sale_id`` appears in ``incoming``, reading only the matching partitions."""
    return filter_to_incoming_keys(
        existing.filter(is_in(PARTITION, get_partition_values(incoming) or [None])),
        incoming,
        "sale_id",
    )


def track_cases(batch: DataFrame, number: int, warehouse: Warehouse) -> None:
    """Store the batch's sales, and upsert each case that has a chargeback event or its sale in the batch."""
    cases_table = MutableTable(warehouse, CASES_TABLE)
    with work_folder(warehouse.root, CASES_TABLE, number) as work_dir:
        if cases_table.notes.get("batch", -1) >= number:
            return
        sales = batch.filter(f"event_type_id = {SALE_EVENT}")
        sales = project(
            sales,
            "sale_id",
            PARTITION,
            mid="source_ref",
            sale_minor_units="amount_minor_units",
        )
        sales = warehouse.put(
            SALES_TABLE, rebalance_by_partition(sales), PARTITION, batch=number
        )
        case_updates = write_parquet(
            _merge_cases(_events_to_cases(batch)), work_dir / "news"
        )
        if cases_table.exists:
            existing_cases = _filter_to_incoming_sales(
                cases_table.read(), union_by_name([case_updates, sales])
            )
            case_updates = write_parquet(
                _merge_cases(union_by_name([existing_cases, case_updates])),
                work_dir / "changed",
            )
        matched_sales = _filter_to_incoming_sales(
            warehouse.read(SALES_TABLE, sales.schema), case_updates
        )
        sale_details = summarise(
            matched_sales,
            ["sale_id"],
            mid="max(mid)",
            sale_minor_units="max(sale_minor_units)",
        )
        cases_table.upsert(
            sale_details.join(case_updates, "sale_id", "right"),
            ["sale_id"],
            batch=number,
        )


def stream_chargeback_cases(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process the ledger stream and return each charged-back sale with its latest case event."""
    warehouse = Warehouse(spark, warehouse_dir)
    events = extract_sales_and_case_events(
        Inputs(spark, data_dir).stream("ledger_events")
    )
    consume(events, warehouse, CASES_TABLE, track_cases, every)
    return (
        MutableTable(warehouse, CASES_TABLE)
        .read()
        .filter("opened_at IS NOT NULL")
        .drop(PARTITION, "last_event_id")
    )
