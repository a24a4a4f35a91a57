"""Exactly-once ingestion of delivered files into warehouse tables.

Each run copies the new files into its own staging directory, so that all its tables see the same
snapshot. It writes to each table under its run ID, clears the staging directory, and only then
commits. An interrupted run is retried under the same ID, so it overwrites its own rows and
clears its own staging directory. The delivered files are never modified.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import literal, is_in
from tillbook.operators.columns import project
from tillbook.operators.joins import skew_join
from tillbook.session import run_concurrently
from tillbook.sources.deliveries import as_chunks, each_file_once
from tillbook.sources.inputs import Inputs
from tillbook.storage.csv_files import round_trip_csv
from tillbook.storage.files import Location, work_folder
from tillbook.storage.scratch import write_parquet
from tillbook.storage.warehouse import Warehouse

STAGED_BYTES_PER_TASK = 16 * 2**20

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Staging:
    """Staging area for a run's intermediate data. Methods that write a DataFrame return it read back from storage."""

    warehouse: Warehouse
    folder: Location

    def hold(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a DataFrame as Parquet until the run ends, so that several tables can share one decoding pass."""
        return write_parquet(df, self.folder / name)

    def spread(self, files: DataFrame, *partition_columns: str) -> DataFrame:
        """Hash-partition staged files or chunks across the cluster, for decoders that window by file or chunk.

        The partition count is set explicitly because Spark would derive it from the compressed size,
        which understates the cost of decoding.
        """
        num_partitions = max(
            self.warehouse.spark.sparkContext.defaultParallelism,
            self.folder.size() // STAGED_BYTES_PER_TASK,
        )
        return files.repartition(num_partitions, *partition_columns)

    def hold_as_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a DataFrame as CSV with a header until the run ends."""
        return round_trip_csv(df, self.folder / name)

    def refill(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a staging table, which remains available for inspection until the next run."""
        return self.warehouse.replace(table, df)


@dataclass(frozen=True)
class FileLoad:
    """A file load definition: which deliveries it accepts and how their files are decoded into table rows.

    ``units`` deduplicates deliveries and determines whether ``decode`` receives whole files or chunks.
    """

    name: str
    feeds: tuple[str, ...]
    decode: Callable[[DataFrame, Staging], dict[str, DataFrame]]
    accepts: str = "true"
    units: Callable[[DataFrame], DataFrame] = each_file_once

    @property
    def register(self) -> str:
        """The name of the registry table that tracks loaded files."""
        return f"{self.name}_loaded_files"

    def offered(self, deliveries: DataFrame) -> DataFrame:
        """Return the deliveries that match this load's feeds and ``accepts`` predicate."""
        return deliveries.filter(f"{is_in('feed', self.feeds)} AND {self.accepts}")

    def _not_yet_loaded(
        self, files: DataFrame, warehouse: Warehouse
    ) -> DataFrame | None:
        """Return the files that aren't in the registry, or None if there are none.

        Files are matched by path only. Filtering on the earliest new arrival lets the scan skip older files' content.
        """
        new_files = skew_join(
            files,
            self.loaded(warehouse, self.register).select("path"),
            "path",
            "left_anti",
        )
        min_received_at = new_files.selectExpr("min(received_at)").first()[0]
        return (
            None
            if min_received_at is None
            else new_files.filter(f"received_at >= {literal(min_received_at)}")
        )

    def run(self, deliveries: DataFrame, warehouse: Warehouse) -> None:
        """Load the deliveries whose paths haven't been loaded before."""
        journal = warehouse.journal(self.register)
        run_id = journal.entry.get("run", 0) + 1
        with work_folder(warehouse.root, self.name, run_id) as staging_dir:
            files = (
                self.offered(deliveries)
                if run_id == 1
                else self._not_yet_loaded(self.offered(deliveries), warehouse)
            )
            if files is None:
                _log.info("%s: no new files", self.name)
                return
            staging = Staging(warehouse, staging_dir)
            files = staging.hold("files", self.units(files))
            registry_entries = project(
                as_chunks(files).filter("lines_before = 0"), "path", "received_at"
            )
            tables = {**self.decode(files, staging), self.register: registry_entries}
            run_concurrently(
                warehouse.spark,
                lambda item: warehouse.put_run(*item, self.register, run_id),
                tables.items(),
            )
        journal.record(run=run_id)
        _log.info("%s: run %d added to %s", self.name, run_id, ", ".join(tables))

    def run_on_landed_files(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None
    ) -> Warehouse:
        """Load new files from the input directory's ``landed_files`` table, and return the warehouse."""
        warehouse = Warehouse(spark, warehouse_dir)
        self.run(Inputs(spark, data_dir).table("landed_files"), warehouse)
        return warehouse

    def loaded(
        self, warehouse: Warehouse, table: str, schema: str | None = None
    ) -> DataFrame:
        """Return the rows written to a table by committed runs, including their ``load_run``."""
        last_committed_run = warehouse.journal(self.register).entry.get("run", 0)
        return warehouse.read(table, schema).filter(f"load_run <= {last_committed_run}")
