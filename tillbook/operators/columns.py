"""Helpers for selecting, deriving and aggregating columns with SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.literals import quoted


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def project(rows: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns``, followed by one column per named SQL expression."""
    return rows.selectExpr(*map(quoted, columns), *_alias_expressions(expressions))


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using named SQL expressions."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def summarise(rows: DataFrame, keys: Iterable[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute one aggregate per measure."""
    return rows.groupBy(*map(quoted, keys)).agg(
        *map(F.expr, _alias_expressions(measures))
    )


def derive_without_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Like ``derive``, but block predicate pushdown for expensive columns used in a later filter.

    Spark pushes a filter below a projection by inlining the projected expressions, so a line
    would be parsed again for every field that the filter references. Filters on a generator's
    output can't be pushed down, and this generator emits exactly one row per input row.
    """
    passthrough_columns = [name for name in rows.columns if name not in expressions]
    generator_expr = f"inline(array(struct({', '.join(map(quoted, expressions))})))"
    return project(rows, *passthrough_columns, **expressions).selectExpr(
        *map(quoted, passthrough_columns), generator_expr
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as form labels or a run summary."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)
