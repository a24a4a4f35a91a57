"""The warehouse: a root directory with one plain Parquet table per subdirectory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.storage.files import Journal, Location
from tillbook.storage.mutable import MutableTable
from tillbook.storage.scratch import resolve_output_folder, write_parquet


class Warehouse:
    """Named tables stored under ``root``, or in a new scratch directory if no root is given.

    Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_folder(spark, root, "warehouse")
        self.is_scratch = not root

    def folder(self, table: str) -> Location:
        """Return a table's location. The name must be an identifier, so that writes cannot escape the root."""
        if not table.isidentifier() or table.startswith("_"):
            raise ValueError(f"not a table name: {table!r}")
        return self.root / table

    def journal(self, name: str) -> Journal:
        """Return the journal that tracks progress for the named job or table."""
        return Journal(self.root / "_journals" / name)

    def is_half_written(self, table: str) -> bool:
        """Return whether a write to the table is in progress or was interrupted."""
        has_temporary_dir = any(
            self.folder(table).last_match(pattern)
            for pattern in ("_temporary", "*/_temporary")
        )
        return has_temporary_dir or bool(self.journal(table).entry.get("swap"))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Pass ``schema`` to skip schema inference."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.folder(table).path)

    def published(
        self, table: str, schema: StructType | None = None
    ) -> DataFrame | None:
        """Read only the rows from committed runs, for downstream jobs. Return None if no run has committed."""
        folder = self.folder(table)
        if journal_name := self.journal(f"{table}_load").entry.get("journal"):
            last_committed_run = self.journal(journal_name).entry.get("run", 0)
            has_rows = last_committed_run > 0 or (folder / "load_run=0").exists()
            return (
                self.read(table, schema).filter(f"load_run <= {last_committed_run}")
                if has_rows
                else None
            )
        if self.is_half_written(table):
            raise RuntimeError(
                f"the warehouse table {table} is half written; let its load finish, or run it again"
            )
        return self.read(table, schema) if folder.exists() else None

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back. Existing data is kept if computing ``rows`` fails."""
        target_table = MutableTable(self, table)
        target_table.replace(rows)
        return target_table.read()

    def put_run(self, table: str, rows: DataFrame, journal: str, run: int) -> None:
        """Write rows to a ``load_run`` partition. They are published once the named journal records that ``run``."""
        load_journal = self.journal(f"{table}_load")
        if not load_journal.entry:
            load_journal.record(journal=journal)
        self.put(table, rows, load_run=run)

    def put(
        self, table: str, rows: DataFrame, /, *partition_by: str, **labels: str | int
    ) -> DataFrame:
        """Write rows to the partition given by ``labels``, such as ``load_run=7``, and read them back.

        The labels become partition columns. Writing with the same labels again overwrites only that
        partition, so retrying an interrupted step does not create duplicates.
        """
        return write_parquet(rows, self._labelled(table, labels), *partition_by)

    def put_once(self, table: str, rows: DataFrame, /, **labels: str | int) -> None:
        """Seed a table with initial rows from another source. Subsequent calls are no-ops."""
        journal = self.journal(f"{table}_opening")
        if not journal.entry:
            self.put(table, rows, **labels)
            journal.record()

    def _labelled(self, table: str, labels: dict[str, str | int]) -> Location:
        folder = self.folder(table)
        for name, value in labels.items():
            if not (isinstance(value, int) or value.isidentifier()):
                raise ValueError(f"not a label: {value!r}")
            folder = folder / f"{name}={value}"
        return folder
