"""Readers for delivered files and email bodies, one row each, with at least ``path``, ``received_at`` and ``content``.

Feeds scale by file count, and each file fits in a single row. The unit of work is a file, or a chunk
of a large file, so line numbering and window functions run within one task without another shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import literal
from tillbook.operators.columns import derive, derive_without_pushdown, project
from tillbook.storage.files import Location

# Approximate chunk size, in characters, used to split large files.
PIECE_LENGTH = 2**18

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _as_deliveries(files_df: DataFrame, folder: Location, feed: str) -> DataFrame:
    return project(
        files_df,
        path=f"substring(path, {len(folder.qualified()) + 2})",
        feed=literal(feed),
        received_at="CAST(modificationTime AS timestamp_ntz)",
        subject="CAST(NULL AS string)",
        sender="CAST(NULL AS string)",
        content="make_valid_utf8(CAST(content AS string))",
    )


def read_folder(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Recursively read a folder's files as deliveries, with paths relative to the folder.

    Invalid UTF-8 bytes are replaced with the Unicode replacement character.
    """
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup="true")
    return _as_deliveries(files_df, Location(spark, folder), feed)


def stream_folder(
    spark: SparkSession, folder: str, feed: str, **options: str
) -> DataFrame:
    """Streaming version of ``read_folder`` that reads each file only once."""
    files_df = spark.readStream.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup="true", **options
    )
    return _as_deliveries(files_df, Location(spark, folder), feed)


def each_file_once(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by path. This also hash-partitions the files by path across the cluster."""
    return deliveries.dropDuplicates(["path"])


def each_piece_once(deliveries: DataFrame, boundary: str = r"\n") -> DataFrame:
    """Deduplicate like ``each_file_once``, but first split large files into chunks for parallel decoding.

    Each chunk ends after a match of the ``boundary`` regex, which must finish at the end of a line.
    ``lines_before`` is the number of lines in the file's preceding chunks.
    """
    chunk_pattern = literal(rf"(?s).{{1,{PIECE_LENGTH}}}.*?(?:{boundary}|\z)")
    chunks_expr = f"IF(octet_length(content) > {PIECE_LENGTH}, regexp_extract_all(content, {chunk_pattern}, 0), array(content))"
    line_offsets_expr = r"""aggregate(
        slice(content, 1, size(content) - 1),
        array(0),
        (counts, piece) -> array_append(counts, element_at(counts, -1) + regexp_count(piece, '\n'))
    )"""
    other_columns = [name for name in deliveries.columns if name != "content"]
    chunks_df = derive_without_pushdown(deliveries, content=chunks_expr).selectExpr(
        *other_columns,
        f"inline_outer(arrays_zip({line_offsets_expr}, content)) AS (lines_before, content)",
    )
    return chunks_df.dropDuplicates(["path", "lines_before"])


def as_chunks(files_df: DataFrame) -> DataFrame:
    """Treat each whole file as a single chunk. Already chunked input is returned unchanged."""
    return (
        files_df
        if "lines_before" in files_df.columns
        else derive(files_df, lines_before="0")
    )


def split_into_lines(files_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode files or chunks into one row per line, with ``keep_columns``, a 1-based ``line_no`` and ``text``.

    LF and CRLF terminators are removed. A trailing newline does not produce an extra line.
    """
    first_line_expr = "lines_before + 1" if "lines_before" in files_df.columns else "1"
    split_df = project(
        files_df,
        *keep_columns,
        _first=first_line_expr,
        _lines=r"split(replace(content, '\r\n', '\n'), '\n')",
    )
    with_size_df = split_df.selectExpr("*", "size(_lines) AS _size")
    # Use an outer explode: for an inner one, Spark infers an array size filter that would split every file again.
    lines_df = with_size_df.selectExpr(
        *keep_columns, "_first", "_size", "posexplode_outer(_lines) AS (_index, text)"
    )
    return project(
        lines_df.filter("_index + 1 < _size OR text != ''"),
        *keep_columns,
        line_no="_first + _index",
        text="text",
    )
