"""Access to the input tables that every job reads from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.literals import is_in
from tillbook.sources.database import (
    DatabaseTable,
    DataFrameTable,
    SourceTable,
    normalise,
)
from tillbook.sources.lookups import parse_lookup_records
from tillbook.sources.schemas import SCHEMAS
from tillbook.storage.files import Location
from tillbook.storage.warehouse import Warehouse

BROADCAST_LIMIT_BYTES = 4 * 2**20

# Streams process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
MAX_BATCH_BYTES = 256 * 2**30


class Inputs:
    """Reader for a folder with one Parquet file or folder, ``<name>.parquet``, per input table.

    The folder may be prefixed with a warehouse path, as in ``/data/warehouse,/data/tables``.
    Tables already loaded into that warehouse are then read from it instead.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        warehouse_path, _, input_path = str(data_dir).rpartition(",")
        if warehouse_path and not Location(spark, input_path).exists():
            warehouse_path, input_path = "", data_dir
        self.spark = spark
        self.data_dir = data_dir
        self.folder = Location(spark, input_path)
        self._warehouse = Warehouse(spark, warehouse_path) if warehouse_path else None

    def stored(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """Read a warehouse table, or return None if no warehouse is configured or the table is unpublished."""
        return self._warehouse.published(name, schema) if self._warehouse else None

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema, casting warehouse flag columns back to boolean."""
        if self._warehouse:
            declared_schema = StructType.fromDDL(SCHEMAS[name])
            stored_df = self.stored(
                name, normalise(self.spark.createDataFrame([], declared_schema)).schema
            )
            if stored_df is not None:
                return stored_df.select(
                    *(
                        stored_df[field.name].cast(field.dataType)
                        for field in declared_schema
                    )
                )
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            (self.folder / f"{name}.parquet").path
        )

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream that picks up files as they are added."""
        # Use a glob so the path can match either a single file or a folder.
        path = (self.folder / f"{{{name}.parquet}}").path
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
            .parquet(path)
        )

    def deliveries(self, *feeds: str) -> DataFrame:
        """Return the landed files for the given feeds, including duplicate deliveries."""
        return self.table("landed_files").filter(is_in("feed", feeds))

    def lookup(self, name: str) -> DataFrame:
        """Read a manually maintained lookup as a typed table, with a broadcast hint if it is small."""
        return self.numbered_lookup(name).drop("line_no")

    def numbered_lookup(self, name: str) -> DataFrame:
        """Read a lookup with each record's ``line_no``, for rules that depend on record order."""
        return self._broadcast_if_small(
            parse_lookup_records(self.table("lookup_files"), name), "lookup_files"
        )

    def fx_rates(self) -> DataFrame:
        """Read the daily exchange rates, with a broadcast hint if the table is small."""
        return self._broadcast_if_small(self.table("fx_rates"), "fx_rates")

    def register_views(self) -> None:
        """Register each input table as a temporary view of the same name for ``spark.sql``."""
        for name in SCHEMAS:
            self.table(name).createOrReplaceTempView(name)

    def _broadcast_if_small(self, rows: DataFrame, table: str) -> DataFrame:
        """Add a broadcast hint if the table is small on disk; otherwise leave the planner to shuffle it."""
        is_small = (self.folder / f"{table}.parquet").size() <= BROADCAST_LIMIT_BYTES
        return F.broadcast(rows) if is_small else rows


def open_source(spark: SparkSession, source: str, table: str) -> SourceTable:
    """Open a table from an input folder, or from a database if ``source`` is a JDBC URL."""
    if str(source).startswith("jdbc:"):
        return DatabaseTable(spark, source, table)
    inputs = Inputs(spark, source)
    if table in SCHEMAS:
        return DataFrameTable(inputs.table(table))
    return DataFrameTable(spark.read.parquet((inputs.folder / f"{table}.parquet").path))
