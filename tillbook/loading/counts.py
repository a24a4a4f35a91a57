"""Reconcile source and warehouse row counts to detect incomplete loads."""

from datetime import date

from pyspark.sql import DataFrame

from tillbook.functions.literals import literal
from tillbook.functions.periods import DAY
from tillbook.loading.strategies import ById, FullRefresh, Strategy
from tillbook.operators.columns import project, union_by_name, summarise
from tillbook.operators.latest import get_latest_per_key
from tillbook.sources.database import DataFrameTable, SourceTable
from tillbook.storage.mutable import MutableTable
from tillbook.storage.warehouse import Warehouse

COUNT_LOG = "source_counts"
RECENT_COUNTS = "recent_counts"

# Sources purge old rows, so source and target are also compared over just the last 52 weeks.
RECENT_DAYS = 364
SAMPLE_DAYS = 14

_SECONDS_PER_DAY = 86_400


def log_source_count(
    warehouse: Warehouse, table: str, run_id: int, row_count: int
) -> None:
    """Record the source row count observed by a load run."""
    entry = project(
        warehouse.spark.range(0, 1, 1, 1),
        logged_at="localtimestamp()",
        record_count=f"bigint({row_count})",
    )
    warehouse.put(COUNT_LOG, entry, table_name=table, load_run=run_id)


def read_count_log(warehouse: Warehouse) -> DataFrame:
    """Read all logged source row counts."""
    return warehouse.read(
        COUNT_LOG,
        "logged_at timestamp_ntz, record_count bigint, table_name string, load_run int",
    )


def get_latest_counts(warehouse: Warehouse) -> DataFrame:
    """Return the latest count log entry for each table."""
    return get_latest_per_key(
        read_count_log(warehouse), ["table_name"], ["logged_at", "load_run"]
    )


def estimate_daily_volume(count_log: DataFrame, as_of: date) -> DataFrame:
    """Estimate each table's new rows per day from its latest count and the latest one at least two weeks old."""
    baseline_filter = (
        f"FILTER (WHERE logged_at <= {literal(as_of - SAMPLE_DAYS * DAY)})"
    )
    endpoints = summarise(
        count_log,
        ["table_name"],
        latest_at="max(logged_at)",
        latest_count="max_by(record_count, logged_at)",
        earlier_at=f"max(logged_at) {baseline_filter}",
        earlier_count=f"max_by(record_count, logged_at) {baseline_filter}",
    )
    elapsed_seconds = "nullif(CAST(latest_at - earlier_at AS decimal(20,6)), 0)"
    return endpoints.selectExpr(
        "*",
        f"(latest_count - earlier_count) * {_SECONDS_PER_DAY} div {elapsed_seconds} AS daily_rows",
    )


def refresh_recent_counts(
    source: SourceTable,
    warehouse: Warehouse,
    table: str,
    strategy: Strategy,
    count_log: DataFrame,
    as_of: date,
) -> None:
    """Store one table's recent source and target counts without affecting other tables.

    For a table with no time column, the lookback window is estimated from its daily volume in the count log.
    """
    target, recent_filter = DataFrameTable(MutableTable(warehouse, table).read()), None
    if not isinstance(strategy, FullRefresh):
        table_log = count_log.filter(f"table_name = {literal(table)}")
        volume = (
            estimate_daily_volume(table_log, as_of).first()
            if isinstance(strategy, ById)
            else None
        )
        recent_filter = strategy.recent(
            strategy.measure(target),
            as_of,
            RECENT_DAYS,
            volume.daily_rows if volume else None,
        )
    tables_by_metric = {"source_count": source, "target_count": target}
    count_rows = union_by_name(
        project(
            dataset.summary(strategy.column, recent_filter),
            **{metric: "bigint(row_count)"},
        )
        for metric, dataset in tables_by_metric.items()
    )
    counts = summarise(
        count_rows, [], **{metric: f"max({metric})" for metric in tables_by_metric}
    )
    warehouse.put(
        RECENT_COUNTS,
        counts.selectExpr("*", f"{RECENT_DAYS} AS days"),
        table_name=table,
    )


def read_recent_counts(warehouse: Warehouse) -> DataFrame:
    """Read each table's latest source and target counts for the lookback window."""
    counts = warehouse.read(
        RECENT_COUNTS,
        "source_count bigint, target_count bigint, days int, table_name string",
    )
    return project(counts, "table_name", "source_count", "target_count", "days")


def check_completeness(warehouse: Warehouse) -> DataFrame:
    """Compare source and target counts per logged table. A negative variance means the warehouse is missing rows."""
    source_counts = get_latest_counts(warehouse)
    target_counts = union_by_name(
        project(
            MutableTable(warehouse, table).read(),
            table_name=literal(table),
            target_count="count(*)",
        )
        for (table,) in source_counts.select("table_name").collect()
    )
    recent_counts = project(
        read_recent_counts(warehouse),
        "table_name",
        recent_source_count="source_count",
        recent_target_count="target_count",
        recent_variance="target_count - source_count",
    )
    total_counts = project(
        source_counts.join(target_counts, "table_name"),
        "table_name",
        source_count="record_count",
        target_count="target_count",
        variance="target_count - record_count",
    )
    return total_counts.join(recent_counts, "table_name", "left")
