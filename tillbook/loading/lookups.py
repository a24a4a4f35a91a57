"""Publish the manually maintained lookups as typed warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import literal
from tillbook.operators.columns import union_by_name
from tillbook.session import run_concurrently
from tillbook.sources.inputs import Inputs
from tillbook.sources.lookups import LOOKUPS, parse_lookup_records
from tillbook.storage.warehouse import Warehouse


def publish_lookups(lookup_files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite each ``lookup_<name>`` table and return one row per stored cell, cast to string."""

    def publish_lookup(name: str) -> DataFrame:
        lookup_df = warehouse.replace(
            f"lookup_{name}", parse_lookup_records(lookup_files, name)
        )
        map_entries = ", ".join(
            f"{literal(column)}, CAST({column} AS string)" for column in LOOKUPS[name]
        )
        return lookup_df.selectExpr(
            f"{literal(name)} AS lookup_name",
            "line_no",
            f"explode(map({map_entries})) AS (column_name, value)",
        )

    return union_by_name(run_concurrently(warehouse.spark, publish_lookup, LOOKUPS))


def load_lookup_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the lookup tables and return one row per stored cell for manual review."""
    return publish_lookups(
        Inputs(spark, data_dir).table("lookup_files"), Warehouse(spark, warehouse_dir)
    )
