"""Daily sync from the source database to the warehouse."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import AS_OF
from tillbook.loading import counts
from tillbook.loading.strategies import (
    ByDate,
    ById,
    ByTimestamp,
    FullRefresh,
    Strategy,
    parse_declaration,
)
from tillbook.loading.tables import LoadResult, load_table
from tillbook.operators.columns import create_literal_df, project
from tillbook.session import run_concurrently
from tillbook.sources.database import SourceTable, as_source
from tillbook.sources.inputs import open_source
from tillbook.storage.warehouse import Warehouse

SOURCE_TABLES: dict[str, Strategy] = {
    "postings": ByDate("postingtime"),
    "ledger_events": ByTimestamp("transaction_time"),
    "fx_rates": ByTimestamp("rate_date"),
    "authorisations": ById("principalid"),
    "captures": ById("transactioncaptureid"),
    "merchants": FullRefresh("merchant_id"),
    "stores": FullRefresh("store_id"),
    "business_history": FullRefresh("bid"),
}

# Returns a source table by name.
SourceReader = Callable[[str], SourceTable | DataFrame]

_RESULT_SCHEMA = """
    table_name string, strategy string, rows_before bigint, rows_removed bigint, rows_written bigint, rows_after bigint
"""

_log = logging.getLogger(__name__)


def resolve_tables(
    declarations: Sequence[str] = (), table: str | None = None
) -> dict[str, Strategy]:
    """Map the declared tables (default: ``SOURCE_TABLES``) to their load strategies, optionally limited to one table."""
    tables = dict(map(parse_declaration, declarations)) or SOURCE_TABLES
    if table is not None and table not in tables:
        raise ValueError(
            f"unknown source table {table!r}; declared are {', '.join(tables)}"
        )
    return tables if table is None else {table: tables[table]}


def make_source_reader(spark: SparkSession, source: str) -> SourceReader:
    """Return a reader for the source tables in a directory or at a JDBC URL."""
    return lambda table: open_source(spark, source, table)


def load_tables(
    read_source: SourceReader,
    warehouse: Warehouse,
    tables: Mapping[str, Strategy] = SOURCE_TABLES,
    run: int | None = None,
    rebuild: bool = False,
    fill: bool = True,
) -> DataFrame:
    """Load the tables concurrently, and return the load metrics for each. See ``load_table`` for the options."""

    def load(name: str) -> LoadResult:
        result = load_table(
            read_source(name),
            warehouse,
            name,
            tables[name],
            run=run,
            rebuild=rebuild,
            fill=fill,
        )
        _log.info(
            "%s: replaced %d rows with %d",
            name,
            result.rows_removed,
            result.rows_written,
        )
        return result

    return create_literal_df(
        warehouse.spark, run_concurrently(warehouse.spark, load, tables), _RESULT_SCHEMA
    )


def sync_tables(
    read_source: SourceReader,
    warehouse: Warehouse,
    tables: Mapping[str, Strategy] = SOURCE_TABLES,
    rebuild: bool = False,
) -> DataFrame:
    """Initialise or update each table, and return its load metrics with the source row count and variance."""
    load_results = load_tables(read_source, warehouse, tables, rebuild=rebuild)
    log_entries = project(
        counts.get_latest_counts(warehouse), "table_name", "load_run", "record_count"
    ).collect()
    source_counts = create_literal_df(
        warehouse.spark,
        log_entries,
        "table_name string, load_run int, source_count bigint",
    )
    return load_results.join(source_counts, "table_name").selectExpr(
        "*", "rows_after - source_count AS variance"
    )


def recount_tables(
    read_source: SourceReader,
    warehouse: Warehouse,
    count_log: DataFrame,
    as_of: date,
    tables: Mapping[str, Strategy] = SOURCE_TABLES,
) -> DataFrame:
    """Refresh the tables' recent counts, and return the stored counts of all tables."""

    def refresh_counts(name: str) -> None:
        counts.refresh_recent_counts(
            as_source(read_source(name)),
            warehouse,
            name,
            tables[name],
            count_log,
            as_of,
        )

    run_concurrently(warehouse.spark, refresh_counts, tables)
    return counts.read_recent_counts(warehouse)


def sync_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    table: str | None = None,
    rebuild: bool = False,
    warehouse_dir: str | None = None,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Load one or all source tables, and report the load metrics and row count variances for each.

    The first run is a full load; later runs follow each table's load strategy. ``tables`` overrides
    the default tables with declarations such as ``refunds:id:refund_id``. ``data_dir`` may be
    a directory or the JDBC URL of the source database.
    """
    selected_tables = resolve_tables(tables, table)
    read_source = make_source_reader(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_results = sync_tables(read_source, warehouse, selected_tables, rebuild).drop(
        "load_run", "source_count"
    )
    recent_counts = recount_tables(
        read_source, warehouse, counts.read_count_log(warehouse), as_of, selected_tables
    )
    return load_results.join(
        project(
            recent_counts, "table_name", recent_variance="target_count - source_count"
        ),
        "table_name",
    )


def backfill_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    first: str,
    last: str,
    warehouse_dir: str,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Reload a date, timestamp or ID range of one table to pick up late-arriving rows."""
    strategy = resolve_tables(tables, table)[table]
    if isinstance(strategy, FullRefresh):
        raise ValueError(f"{table} is loaded whole and has no ranges")
    source = make_source_reader(spark, data_dir)(table)
    warehouse = Warehouse(spark, warehouse_dir)
    result = load_table(
        source,
        warehouse,
        table,
        strategy,
        first=strategy.parse(first),
        last=strategy.parse(last),
    )
    return create_literal_df(spark, [result], _RESULT_SCHEMA)
