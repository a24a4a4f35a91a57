"""Daily import of all delivered files, with a registry that records the outcome for each file.

Each feed's load tracks its own loaded files, so this job, the single-feed jobs and the streaming jobs
can run one after another in any order. A file is added to the registry once its load has finished.
"""

from collections.abc import Sequence
from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import AS_OF
from tillbook.functions.literals import literal, is_in
from tillbook.loading import clearing, mail, settlement, sheets
from tillbook.loading.ingest import FileLoad
from tillbook.operators.columns import project, union_by_name, summarise
from tillbook.operators.joins import skew_join
from tillbook.session import run_concurrently
from tillbook.sources.clearing import HAS_VALID_FILE_NAME, RECORDS_TABLE
from tillbook.sources.inputs import Inputs
from tillbook.sources.settlement import MAIL_FEED
from tillbook.storage.files import work_folder
from tillbook.storage.scratch import write_parquet
from tillbook.storage.warehouse import Warehouse

FILE_REGISTRY = "landed_files_register"

_FILE_REGISTRY_SCHEMA = "path string, feed string, load_run int, accepted boolean, loaded_records bigint, set_aside bigint"


class _Route(NamedTuple):
    """A file load with its file name predicate, target tables and quarantine table."""

    load: FileLoad
    name_rule: str
    tables: Sequence[str]
    quarantine: str | None

    @property
    def takes(self) -> str:
        return f"({is_in('feed', self.load.feeds)} AND ({self.name_rule}))"

    def tallies(self, files: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Count loaded records and quarantined lines per path, starting at the first run that loaded any of ``files``."""
        loaded_files = skew_join(
            self.load.loaded(warehouse, self.load.register), files, "path", "left_semi"
        )
        run_filter = f"load_run >= {literal(loaded_files.selectExpr('min(load_run)').first()[0])}"
        metric_by_table = dict.fromkeys(self.tables, "loaded_records") | {
            self.quarantine: "set_aside"
        }
        return union_by_name(
            summarise(
                self.load.loaded(warehouse, table, "path string").filter(run_filter),
                ["path"],
                **{metric: "count(*)"},
            )
            for table, metric in metric_by_table.items()
            if table
        )


def _build_routes(uploaded_at: datetime) -> list[_Route]:
    fee_loads = (
        sheets.VISA_FEE_LOAD,
        sheets.MASTERCARD_FEE_LOAD,
        sheets.NON_SALE_FEE_LOAD,
    )
    sheet_loads = (
        *fee_loads,
        sheets.APPLICATION_LOAD,
        sheets.make_adjustment_load(uploaded_at),
    )
    is_report = f"feed = {literal(MAIL_FEED)} OR {settlement.IS_DAILY_REPORT}"
    return [
        _Route(
            clearing.CLEARING_LOAD,
            HAS_VALID_FILE_NAME,
            [RECORDS_TABLE],
            clearing.QUARANTINE,
        ),
        _Route(
            settlement.SETTLEMENT_LOAD,
            is_report,
            list(settlement.TABLES.values()),
            settlement.QUARANTINE,
        ),
        _Route(mail.REJECT_LOAD, "true", [mail.REJECT_REPORTS], None),
        *(
            _Route(load, load.accepts, [load.name], f"{load.name}_quarantine")
            for load in sheet_loads
        ),
    ]


def read_file_registry(warehouse: Warehouse) -> DataFrame:
    """Return one row per file processed by a committed run."""
    empty_df = warehouse.spark.createDataFrame([], _FILE_REGISTRY_SCHEMA)
    registry_df = warehouse.published(FILE_REGISTRY, empty_df.schema)
    return empty_df if registry_df is None else registry_df.select(*empty_df.columns)


def import_deliveries(
    deliveries: DataFrame, warehouse: Warehouse, uploaded_at: datetime
) -> None:
    """Route each unregistered file to its feed's load, then record the outcome in the registry.

    Files with an unknown feed or an invalid name for their feed are recorded as not ``accepted``.
    Adjustment sheets are timestamped with ``uploaded_at``.
    """
    routes = _build_routes(uploaded_at)
    journal = warehouse.journal(FILE_REGISTRY)
    run_id = journal.entry.get("run", 0) + 1
    when_clauses = " ".join(
        f"WHEN {route.takes} THEN {route_id}" for route_id, route in enumerate(routes)
    )
    routed_files = project(
        deliveries, "path", "feed", route=f"CASE {when_clauses} END"
    ).distinct()
    with work_folder(warehouse.root, FILE_REGISTRY, run_id) as work_dir:
        new_files = write_parquet(
            skew_join(routed_files, read_file_registry(warehouse), "path", "left_anti"),
            work_dir / "files",
        )
        route_ids = [
            route_id for (route_id,) in new_files.select("route").distinct().collect()
        ]
        if not route_ids and run_id > 1:
            return

        def load_route(route: _Route) -> DataFrame:
            route.load.run(deliveries.filter(route.takes), warehouse)
            return route.tallies(new_files, warehouse)

        record_counts = run_concurrently(
            warehouse.spark,
            load_route,
            [routes[route_id] for route_id in route_ids if route_id is not None],
        )
        entries = project(
            new_files,
            "path",
            "feed",
            accepted="route IS NOT NULL",
            loaded_records="0L",
            set_aside="0L",
        )
        aggregations = {
            "loaded_records": "sum(loaded_records)",
            "set_aside": "sum(set_aside)",
        }
        file_results = summarise(
            union_by_name([entries, *record_counts]),
            ["path"],
            feed="max(feed)",
            accepted="max(accepted)",
            **aggregations,
        )
        warehouse.put_run(
            FILE_REGISTRY,
            file_results.filter("accepted IS NOT NULL"),
            FILE_REGISTRY,
            run_id,
        )
    journal.record(run=run_id)


def import_landed_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str] = (),
    as_of: date = AS_OF,
    at: time = sheets.UPLOAD_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load new files from the given feeds (default: all), and return the registry of processed files."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sheets.seed_adjustments(inputs, warehouse)
    deliveries = inputs.deliveries(*feeds) if feeds else inputs.table("landed_files")
    import_deliveries(deliveries, warehouse, datetime.combine(as_of, at))
    return read_file_registry(warehouse)
