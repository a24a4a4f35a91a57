"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage.files import Location, WorkFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_folder_lock = threading.Lock()
_folders_to_clean_up: ContextVar[list[WorkFolder]] = ContextVar("to_tidy")


def _resolve_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _checkpoint_folder_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if folder:
            return folder
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
        return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique location under the session's checkpoint folder."""
    return (
        Location(spark, _resolve_checkpoint_folder(spark))
        / f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(
    spark: SparkSession, path: str | None, prefix: str
) -> Location:
    """Return the job's output folder: ``path`` if given, otherwise a new scratch folder."""
    return Location(spark, path) if path else new_scratch_folder(spark, prefix)


def write_parquet(rows: DataFrame, folder: Location, *partition_by: str) -> DataFrame:
    """Overwrite the entire folder with ``rows`` as Parquet and return a DataFrame that reads the written files."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        folder.path, "overwrite", list(partition_by)
    )
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    folder = WorkFolder(
        Location(rows.sparkSession, _resolve_checkpoint_folder(rows.sparkSession)),
        "rows",
    )
    _folders_to_clean_up.get([]).append(folder)
    return write_parquet(rows, folder / "rows")


@contextmanager
def tidy_scratch() -> Iterator[None]:
    """On exit, delete the scratch data materialised within the block. Other threads' data is unaffected.

    DataFrames built inside the block must be written or shown before it exits.
    """
    folders: list[WorkFolder] = []
    token = _folders_to_clean_up.set(folders)
    try:
        yield
    finally:
        _folders_to_clean_up.reset(token)
        for folder in folders:
            folder.discard()
