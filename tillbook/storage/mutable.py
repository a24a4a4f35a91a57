"""Crash-safe overwrites and upserts for Parquet tables.

Spark's dynamic partition overwrite replaces partitions one at a time, and a partition's retained
rows have no other copy. New partitions are therefore written to a staging folder and recorded in
a journal first. An interrupted swap is completed the next time the table is opened.
"""

from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillbook.functions.literals import is_in
from tillbook.operators.columns import project, union_by_name, summarise
from tillbook.storage.files import WorkFolder
from tillbook.storage.scratch import write_parquet

if TYPE_CHECKING:
    from tillbook.storage.warehouse import Warehouse

PARTITION = "part"


def get_partition_values(rows: DataFrame) -> list:
    """Collect the distinct values of the partition column."""
    return [row[0] for row in rows.select(PARTITION).distinct().collect()]


def _partition_columns(rows: DataFrame) -> list[str]:
    return [PARTITION] if PARTITION in rows.columns else []


def rebalance_by_partition(rows: DataFrame) -> DataFrame:
    """Rebalance by the partition column, if present, so each partition's task count scales with its size."""
    return rows.hint("rebalance", PARTITION) if PARTITION in rows.columns else rows


class MutableTable:
    """A mutable warehouse table, partitioned by the ``part`` column if it has one."""

    def __init__(self, warehouse: "Warehouse", name: str):
        self._warehouse = warehouse
        self._name = name
        self._folder = warehouse.folder(name)
        self._journal = warehouse.journal(name)
        if self._journal.entry.get("swap"):
            self._finish_swap()

    @property
    def exists(self) -> bool:
        return bool(self._journal.entry)

    @property
    def notes(self) -> dict:
        """Metadata stored with the latest commit."""
        return self._journal.entry.get("notes", {})

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._journal.entry["schema"])

    def read(self) -> DataFrame:
        return self._warehouse.read(self._name, self._schema)

    def replace(
        self, rows: DataFrame, partition_filter: str | None = None, **notes
    ) -> None:
        """Overwrite the partitions matching ``partition_filter`` (by default, the whole table) with ``rows``.

        ``rows`` may be derived from the table itself. ``notes`` are stored as commit metadata.
        """
        rows = rebalance_by_partition(rows)
        commit_info = {
            "change": self._last_change + 1,
            "schema": rows.schema.jsonValue(),
            "notes": notes,
        }
        staging_folder, swap = self._begin_change(), None
        try:
            if self._folder.exists():
                emptied_partitions = self._partitions_left_empty(
                    write_parquet(rows, staging_folder / "rows"), partition_filter
                )
                swap = {
                    "rows": (staging_folder / "rows").path,
                    "whole": partition_filter is None,
                    "emptied": emptied_partitions,
                }
            else:
                write_parquet(rows, staging_folder / "rows", *_partition_columns(rows))
                (staging_folder / "rows").move_to(self._folder)
        except BaseException:
            staging_folder.discard()
            raise
        self._journal.record(**commit_info, swap=swap)
        if swap:
            self._finish_swap()
        else:
            staging_folder.discard()

    def upsert(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        partitions: Sequence | None = None,
        **notes,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows that match on ``key_columns``. Keys must not be null.

        By default, only the partitions present in ``rows`` are read and rewritten. If a key can move
        between partitions, pass all affected ``partitions``.
        """
        if not self.exists:
            self.replace(rows, **notes)
            return
        staging_folder = self._begin_change()
        rows = write_parquet(rows, staging_folder / "arrived")
        partitions = get_partition_values(rows) if partitions is None else partitions
        if not partitions:
            staging_folder.discard()
            return
        partition_filter = is_in(PARTITION, partitions)
        self.replace(
            union_by_name(
                [
                    rows,
                    self.read()
                    .filter(partition_filter)
                    .join(rows, list(key_columns), "left_anti"),
                ]
            ),
            partition_filter,
            **notes,
        )

    @property
    def _last_change(self) -> int:
        return self._journal.entry.get("change", 0)

    def _aside(self, commit_number: int) -> WorkFolder:
        return WorkFolder(self._warehouse.root, f"{self._name}-change", commit_number)

    def _begin_change(self) -> WorkFolder:
        """Delete any staging files left by the previous commit and return the next commit's staging folder."""
        self._aside(self._last_change).discard()
        return self._aside(self._last_change + 1)

    def _partitions_left_empty(
        self, rows: DataFrame, partition_filter: str | None
    ) -> list[str]:
        if partition_filter is None:
            return []
        existing_df = project(
            self.read().filter(partition_filter), PARTITION, is_new="false"
        )
        new_df = project(rows, PARTITION, is_new="true")
        emptied_df = summarise(
            union_by_name([existing_df, new_df]),
            [PARTITION],
            is_refilled="bool_or(is_new)",
        ).filter("NOT is_refilled")
        return [str(row[PARTITION]) for row in emptied_df.collect()]

    def _finish_swap(self) -> None:
        swap = self._journal.entry["swap"]
        staged_df = self._warehouse.spark.read.schema(self._schema).parquet(
            swap["rows"]
        )
        writer = staged_df.write.option(
            "partitionOverwriteMode", "static" if swap["whole"] else "dynamic"
        )
        writer.parquet(self._folder.path, "overwrite", _partition_columns(staged_df))
        for value in swap["emptied"]:
            write_parquet(
                staged_df.drop(PARTITION).filter("false"),
                self._folder / f"{PARTITION}={value}",
            )
        self._journal.record(swap=None)
        self._aside(self._last_change).discard()
