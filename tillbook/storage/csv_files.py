"""Lossless reading and writing of CSV files with a header row.

Nulls are written as empty fields and empty strings as a pair of quotes. Whitespace, quotes,
line breaks and microsecond precision are preserved.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillbook.storage.files import Location

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# The reader converts any field equal to nullValue to null, which by default includes quoted
# empty strings. Use Unicode noncharacters as a sentinel, since they do not occur in real text.
_NULL_MARKER = "\ufdd0\ufdd1"


def write_csv(
    df: DataFrame, folder: Location, *partition_by: str, **options: str
) -> None:
    """Write ``df`` as CSV, overwriting the entire folder."""
    writer = df.write.options(
        **_CSV_OPTIONS, **options, partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).csv(folder.path, "overwrite")


def read_csv(schema: StructType, *locations: Location) -> DataFrame:
    """Read files or folders written by ``write_csv``, failing fast on malformed records."""
    reader = locations[0].spark.read.options(
        **_CSV_OPTIONS, multiLine="true", nullValue=_NULL_MARKER, mode="FAILFAST"
    )
    return reader.csv([location.path for location in locations], schema)


def round_trip_csv(df: DataFrame, folder: Location, *partition_by: str) -> DataFrame:
    """Write ``df`` as CSV and return a DataFrame that reads the written files."""
    write_csv(df, folder, *partition_by)
    return read_csv(df.schema, folder)
