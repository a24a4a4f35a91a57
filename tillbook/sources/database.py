"""Source tables backed by a JDBC database or by a DataFrame."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from tillbook.functions.literals import literal, quoted
from tillbook.operators.columns import project

# A range of column values, as a mapping of comparison operator to bound: {">=": 1, "<": 9}.
Bounds = Mapping[str, Any]


def bounds_predicate(
    column: str, bounds: Bounds, to_literal: Callable[[Any], str] = literal
) -> str:
    """Build a SQL predicate that restricts ``column`` to ``bounds``."""
    return (
        " AND ".join(
            f"{column} {operator} {to_literal(value)}"
            for operator, value in bounds.items()
        )
        or "1 = 1"
    )


def _portable_literal(value: int | date | None) -> str:
    """Format a value as a dialect-independent SQL literal."""
    return f"'{value}'" if isinstance(value, date) else literal(value)


def build_partition_predicates(
    column: str, lower_bound: int | date, upper_bound: int | date, num_partitions: int
) -> list[str]:
    """Build equal-width range partition predicates on an id, date or timestamp column. Each row matches exactly one.

    Spark can generate these itself for ids and dates, but not for timestamps without a time zone.
    """
    split_points = {
        lower_bound + (upper_bound - lower_bound) * i // num_partitions
        for i in range(1, num_partitions)
    } or {lower_bound}
    if isinstance(lower_bound, datetime):
        split_points = {point.replace(microsecond=0) for point in split_points}
    boundaries = [_portable_literal(point) for point in sorted(split_points)]
    inner_predicates = [
        f"{column} >= {start} AND {column} < {end}"
        for start, end in pairwise(boundaries)
    ]
    return [
        f"({column} < {boundaries[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]


@dataclass(frozen=True)
class DatabaseTable:
    """A table in the source database. ``options`` are passed to Spark's JDBC source."""

    spark: SparkSession
    url: str
    name: str
    connections: int = 16
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def _properties(self) -> dict[str, str]:
        return {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}

    def summary(self, column: str | None, bounds: Bounds | None = None) -> DataFrame:
        """Return the row count and a column's min and max as one row, pushing the aggregation down to the database."""
        count_expr = (
            "count_big(*)" if self.url.startswith("jdbc:sqlserver") else "count(*)"
        )
        min_max_exprs = (
            f"min({column}) lowest, max({column}) highest"
            if column
            else "0 lowest, 0 highest"
        )
        query = f"SELECT {count_expr} row_count, {min_max_exprs} FROM {self.name} WHERE {bounds_predicate(column, bounds or {}, _portable_literal)}"
        return self.spark.read.jdbc(
            self.url, f"({query}) summary", properties=self._properties
        )

    def read(self, column: str | None, lower_bound: Any, upper_bound: Any) -> DataFrame:
        """Read the table in parallel, partitioning ``column`` between ``lower_bound`` and ``upper_bound``.

        Timestamps are read as stored, without a time zone. Filters on the result are pushed down to the
        database, so an incremental load fetches only its range, using all connections in parallel.
        """
        can_partition = column is not None and lower_bound is not None
        predicates = (
            build_partition_predicates(
                column, lower_bound, upper_bound, self.connections
            )
            if can_partition
            else None
        )
        return self.spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=self._properties
        )


@dataclass(frozen=True)
class DataFrameTable:
    """Adapter that gives a DataFrame the ``DatabaseTable`` interface. Spark handles reading and partitioning."""

    rows: DataFrame

    def summary(self, column: str | None, bounds: Bounds | None = None) -> DataFrame:
        column_expr = quoted(column) if column else "0"
        filtered = self.rows.filter(bounds_predicate(column_expr, bounds or {}))
        return project(
            filtered,
            row_count="count(*)",
            lowest=f"min({column_expr})",
            highest=f"max({column_expr})",
        )

    def read(self, column: str | None, lower_bound: Any, upper_bound: Any) -> DataFrame:
        return self.rows


SourceTable = DatabaseTable | DataFrameTable


def as_source(source: SourceTable | DataFrame) -> SourceTable:
    return DataFrameTable(source) if isinstance(source, DataFrame) else source


def normalise(source: DataFrame) -> DataFrame:
    """Normalise a source table for the warehouse: lower-case the column names and cast booleans to 1, 0 or null."""
    columns = {
        field.name.lower(): (
            f"int({quoted(field.name)})"
            if field.dataType == BooleanType()
            else quoted(field.name)
        )
        for field in source.schema
    }
    return project(source, **columns)
