"""Load a source table into the warehouse using a full or incremental strategy."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from tillbook.functions.literals import literal, quoted
from tillbook.loading.counts import log_source_count
from tillbook.loading.strategies import TableStats, FullRefresh, Incremental, Strategy
from tillbook.operators.columns import derive, union_by_name
from tillbook.sources.database import DataFrameTable, SourceTable, as_source, normalise
from tillbook.storage.mutable import PARTITION, MutableTable
from tillbook.storage.warehouse import Warehouse


class LoadResult(NamedTuple):
    """Row count metrics for one load run."""

    table_name: str
    strategy: str
    rows_before: int
    rows_removed: int
    rows_written: int
    rows_after: int


def load_table(
    source: SourceTable | DataFrame,
    warehouse: Warehouse,
    table_name: str,
    strategy: Strategy,
    *,
    run: int | None = None,
    first: Any = None,
    last: Any = None,
    rebuild: bool = False,
    fill: bool = False,
) -> LoadResult:
    """Sync the warehouse table ``table_name`` with its source and log the source row count.

    Loaded rows are tagged with ``load_run``: the given ``run``, or the next run number. ``first`` and ``last``
    override the bounds of an incremental range, for a backfill. ``rebuild`` forces a full load regardless of
    strategy and recomputes the partition granularity, as does the first incremental run after a full refresh.
    ``fill`` loads the entire source if the target is empty or has never been fully loaded.
    """
    target = MutableTable(warehouse, table_name)
    run = target.notes.get("run", 0) + 1 if run is None else run
    source = as_source(source)
    source_stats = strategy.measure(source)
    log_source_count(warehouse, table_name, run, source_stats.rows)

    def read_source(lower_bound: Any, upper_bound: Any) -> DataFrame:
        return derive(
            normalise(
                source.read(strategy.column, *strategy.span(lower_bound, upper_bound))
            ),
            load_run=f"int({run})",
        )

    rows_before, last_partition = _get_row_count_and_last_partition(target)
    last = _default_if_none(last, source_stats.highest)
    is_fully_loaded = target.notes.get("filled", False)
    if isinstance(strategy, FullRefresh):
        target.replace(
            read_source(source_stats.lowest, source_stats.highest), run=run, filled=True
        )
    elif rebuild or (
        last_partition is None if rows_before else fill or source_stats.highest is None
    ):
        _overwrite_table(
            read_source(source_stats.lowest, source_stats.highest),
            source_stats,
            target,
            strategy,
            run=run,
            filled=True,
        )
    elif not rows_before:
        first = _default_if_none(first, strategy.start_from(source_stats))
        _overwrite_table(
            read_source(first, last).filter(strategy.between(first, last)),
            source_stats,
            target,
            strategy,
            run=run,
        )
    else:
        if first is None and fill and not is_fully_loaded:
            first, is_fully_loaded = source_stats.lowest, True
        first = (
            _get_watermark(target, last_partition, strategy) if first is None else first
        )
        if last is None or first > last:
            return LoadResult(table_name, strategy.name, rows_before, 0, 0, rows_before)
        rows_removed, rows_written = _reload_range(
            read_source(first, last),
            target,
            strategy,
            first,
            last,
            run=run,
            filled=is_fully_loaded,
        )
        return LoadResult(
            table_name,
            strategy.name,
            rows_before,
            rows_removed,
            rows_written,
            rows_before - rows_removed + rows_written,
        )
    rows_after = target.read().count()
    return LoadResult(
        table_name, strategy.name, rows_before, rows_before, rows_after, rows_after
    )


def _default_if_none(value: Any, default: Any) -> Any:
    return default if value is None else value


def _with_partition_column(
    df: DataFrame, strategy: Incremental, grain: Any
) -> DataFrame:
    return derive(df, **{PARTITION: strategy.partition(quoted(strategy.column), grain)})


def _get_row_count_and_last_partition(target: MutableTable) -> tuple[int, Any]:
    """Return the target's row count and last partition, if any, using only file paths and footers."""
    if not target.exists:
        return 0, None
    target_df = target.read()
    return tuple(
        target_df.selectExpr(
            "count(*)",
            f"max({PARTITION})" if PARTITION in target_df.columns else "NULL",
        ).first()
    )


def _overwrite_table(
    df: DataFrame,
    source_stats: TableStats,
    target: MutableTable,
    strategy: Incremental,
    **metadata,
) -> None:
    """Overwrite the whole target, choosing the partition granularity from the source's size."""
    grain = strategy.choose_grain(source_stats)
    target.replace(_with_partition_column(df, strategy, grain), **metadata, grain=grain)


def _get_watermark(
    target: MutableTable, last_partition: Any, strategy: Incremental
) -> Any:
    """Return the start of the next incremental range, scanning only the last partition."""
    last_partition_df = target.read().filter(f"{PARTITION} = {literal(last_partition)}")
    return strategy.resume_from(
        strategy.measure(DataFrameTable(last_partition_df)).highest
    )


def _reload_range(
    source_df: DataFrame,
    target: MutableTable,
    strategy: Incremental,
    first: Any,
    last: Any,
    **metadata,
) -> tuple[int, int]:
    """Overwrite a range of the target with source rows and return the number of rows removed and written."""
    target_df = target.read()
    grain = target.notes["grain"]
    range_filter = strategy.between(first, last)
    min_partition, max_partition = (
        strategy.partition(literal(bound), grain) for bound in (first, last)
    )
    partition_filter = (
        f"{PARTITION} >= {min_partition} AND {PARTITION} <= {max_partition}"
    )
    rows_removed = target_df.filter(f"{partition_filter} AND {range_filter}").count()
    retained_df = target_df.filter(f"{partition_filter} AND NOT ({range_filter})")
    incoming_df = _with_partition_column(
        source_df.filter(range_filter), strategy, grain
    )
    target.replace(
        union_by_name([retained_df, incoming_df]),
        partition_filter,
        **metadata,
        grain=grain,
    )
    return (
        rows_removed,
        target.read().filter(f"{partition_filter} AND {range_filter}").count(),
    )
