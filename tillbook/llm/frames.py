"""DataFrame helpers shared by several operators. All of them run entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_join
from tillbook.storage.scratch import materialise

MAX_BROADCAST_BYTES = 32 * 2**20


def document_key() -> Column:
    """Build a composite key from doc_id and the text hash, which distinguishes documents with null or duplicate IDs."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so the helper ``columns`` can be added without name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack_rows(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Reverse ``pack_rows``, keeping ``extra_cols``. These replace input columns of the same name."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *extra_cols
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table, adding a broadcast hint if its measured size is within ``MAX_BROADCAST_BYTES``."""
    materialized = materialise(rows)
    size = (
        materialized.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return F.broadcast(materialized) if size <= MAX_BROADCAST_BYTES else materialized


def with_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto materialized ``rows`` by the ``doc`` key, once for each matching row of ``docs``.

    A semi join on the keys filters ``docs`` first. The keys are much smaller than the full rows, so this
    usually avoids shuffling unmatched texts.
    """
    texts = docs.select(document_key().alias("doc"), "text")
    return skew_join(
        skew_join(texts, materialize_lookup(rows.select("doc")), "doc", "left_semi"),
        rows,
        "doc",
        "inner",
    )


def with_offsets(
    rows: DataFrame,
    size: Column,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``offset``, the cumulative sum of ``size`` over the preceding rows of the same group.

    Each group is ordered by the ``stretch`` bucket column and then by ``order_by``. Windows cover either one
    bucket's rows or a group's bucket totals, so no task has to process all the rows of a group.
    """

    def exclusive_cumsum(value: Column, window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    keys = [*group_by, "stretch"]
    totals = rows.groupBy(*keys).agg(F.sum(size).alias("total"))
    base_offsets = totals.select(
        *keys,
        exclusive_cumsum(
            F.col("total"), Window.partitionBy(*group_by).orderBy("stretch")
        ).alias("base")
    )
    local_offsets = rows.withColumn(
        "offset", exclusive_cumsum(size, Window.partitionBy(*keys).orderBy(*order_by))
    )
    return (
        skew_join(local_offsets, base_offsets, keys, "inner")
        .withColumn("offset", F.col("offset") + F.col("base"))
        .drop("base")
    )
