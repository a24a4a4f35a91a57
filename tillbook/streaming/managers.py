"""Maintain manager validity spans (SCD Type 2) from snapshots that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import literal
from tillbook.operators.columns import derive, project, union_by_name
from tillbook.operators.spans import build_spans_from_days
from tillbook.plans.managers import MANAGER_NAME_COLUMNS, get_latest_daily_snapshots
from tillbook.sources.inputs import Inputs
from tillbook.storage.mutable import PARTITION, MutableTable
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.runner import (
    consume,
    id_partition_expr,
    filter_to_incoming_keys,
)

HISTORY_TABLE = "manager_history"
SEEN_DAYS_TABLE = "manager_history_days"
BUSINESSES_PER_PARTITION = 1_000_000


def merge_snapshots(batch: DataFrame, number: int, warehouse: Warehouse) -> None:
    """Rebuild the spans of the businesses in the batch, starting from the batch's earliest date.

    Earlier snapshots are not reread. The existing spans that start before that date are sufficient,
    because a snapshot that did not start a span has the same values as the span it extends.
    """
    history_table = MutableTable(warehouse, HISTORY_TABLE)
    daily_snapshots = incoming = warehouse.put(
        SEEN_DAYS_TABLE, get_latest_daily_snapshots(batch), batch=number
    )
    if history_table.exists:
        start_date = literal(incoming.selectExpr("min(valid_from)").first()[0])
        prior_spans = filter_to_incoming_keys(
            history_table.read().filter(f"valid_from < {start_date}"), incoming, "bid"
        )
        recent_snapshots = filter_to_incoming_keys(
            warehouse.read(SEEN_DAYS_TABLE, incoming.schema).filter(
                f"valid_from >= {start_date}"
            ),
            incoming,
            "bid",
        )
        daily_snapshots = union_by_name(
            project(df, "bid", "valid_from", *MANAGER_NAME_COLUMNS)
            for df in (prior_spans, get_latest_daily_snapshots(recent_snapshots))
        )
    spans = build_spans_from_days(daily_snapshots, "bid", MANAGER_NAME_COLUMNS)
    history_table.upsert(
        derive(
            spans, **{PARTITION: id_partition_expr("bid", BUSINESSES_PER_PARTITION)}
        ),
        ["bid"],
    )


def stream_manager_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process the manager snapshot stream and return the resulting validity spans."""
    warehouse = Warehouse(spark, warehouse_dir)
    consume(
        Inputs(spark, data_dir).stream("manager_snapshots"),
        warehouse,
        HISTORY_TABLE,
        merge_snapshots,
        every,
    )
    return MutableTable(warehouse, HISTORY_TABLE).read().drop(PARTITION)
