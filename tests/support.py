"""Test helpers for building small inputs and comparing results."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.expected import expected_sql
from tillbook.operators.columns import create_literal_df
from tillbook.sources.schemas import SCHEMAS
from tillbook.storage.files import WorkFolder


class SimulatedInterruption(Exception):
    """Raised to simulate a job interruption."""


@contextmanager
def stopped_at(owner, name: str, when=lambda *args, **kwargs: True) -> Iterator[None]:
    """Inject a failure before any ``owner.name`` call whose arguments satisfy ``when``; expect the block to raise."""
    original = getattr(owner, name)

    def maybe_interrupt(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedInterruption("cut short")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="cut short"
    ):
        patch.setattr(owner, name, maybe_interrupt)
        yield


@contextmanager
def killed_at(owner, name: str, when=lambda *args, **kwargs: True) -> Iterator[None]:
    """Like ``stopped_at``, but skip work directory cleanup to simulate a killed process."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(WorkFolder, "discard", lambda folder: None)
        with stopped_at(owner, name, when):
            yield


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling missing columns with null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_literal_df(
        spark, [[row.get(column) for column in columns] for row in rows], SCHEMAS[name]
    )


def append_rows(folder: Path, name: str, rows: Iterable[dict]) -> None:
    """Append rows to an input table as a single Parquet file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_input_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


def make_landed_file(path: str, content: str, feed: str = "test") -> dict:
    return {
        "path": path,
        "feed": feed,
        "received_at": datetime(2024, 5, 1),
        "content": content,
    }


def make_lookup_rows(**lookups: Iterable[str]) -> list[dict]:
    """Build ``lookup_files`` rows from the CSV lines of each lookup."""
    return [
        {"name": name, "content": "\n".join(["header", *lines])}
        for name, lines in lookups.items()
    ]


def sheet(feed: str, *lines: str, path: str | None = None) -> dict:
    return make_landed_file(path or f"{feed}.csv", "\n".join(["header", *lines]), feed)


def files(
    spark: SparkSession, contents: dict[str, str], feed: str = "test"
) -> DataFrame:
    return table(
        spark,
        "landed_files",
        [make_landed_file(path, content, feed) for path, content in contents.items()],
    )


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_expected_sql(name: str, data_dir: str | Path) -> tuple[list[str], Counter]:
    """Run one of the library's reference SQL queries in DuckDB and return its columns and rows."""
    return run_sql(expected_sql(name), data_dir)


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], Counter]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return result.columns, Counter(result.fetchall())


def assert_matches_expected_sql(df: DataFrame, name: str, data_dir: str | Path) -> None:
    columns, expected = run_expected_sql(name, data_dir)
    assert sorted(df.columns) == sorted(columns)
    assert row_counts(df, *columns) == expected


def list_leftover_work_dirs(folder: str | Path) -> list[str]:
    """Return the names of work directories that a job did not clean up."""
    persistent_dirs = ("_journals", "_checkpoints")
    return [
        path.name
        for path in Path(folder).iterdir()
        if path.name.startswith("_") and path.name not in persistent_dirs
    ]
