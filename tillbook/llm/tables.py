"""Read corpus tables from an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.storage.files import Location

# Spark reads a single file up to this size with only one or two tasks, regardless of the available cores.
_SMALL_FILE_BYTES = 64 * 2**20


def _get_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``, casting untyped null (void) columns to string."""
    df = spark.read.parquet(_get_table_location(spark, data_dir, name).path)
    return df.withColumns(
        {
            column: F.lit(None).cast("string")
            for column, dtype in df.dtypes
            if dtype == "void"
        }
    )


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning a single small file across all cores."""
    df = read_table(spark, data_dir, name)
    if (
        _get_table_location(spark, data_dir, name).size() <= _SMALL_FILE_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
