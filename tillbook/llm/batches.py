"""Helpers for applying a Python function to a text column in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillbook.llm.frames import pack_rows, unpack_rows

# Maximum number of rows of a batch converted to Python objects at a time.
MAX_BATCH_ROWS = 256


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def iter_batch_slices(batch: pa.Array | pa.RecordBatch) -> Iterator:
    """Yield consecutive zero-copy slices of at most ``MAX_BATCH_ROWS`` rows."""
    return (
        batch.slice(start, MAX_BATCH_ROWS)
        for start in range(0, len(batch), MAX_BATCH_ROWS)
    )


def annotate_text(
    df: DataFrame, annotate_fn: Callable[[bytes], tuple[Any, ...]], schema_ddl: str
) -> DataFrame:
    """Apply ``annotate_fn`` to the UTF-8 bytes of ``text`` and add its output as the columns in ``schema_ddl``.

    Requires no shuffle and sends only the text to Python workers. Existing columns with the same names are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def annotate_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(list(map(annotate_fn, chunk.to_pylist())), arrow_type)
            for chunk in iter_batch_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return unpack_rows(
        pack_rows(df, found=annotate_batch(encode_utf8("text"))).select(
            "row", "found.*"
        ),
        *schema.names
    )
