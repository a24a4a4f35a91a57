"""Joins between large tables whose join keys may be skewed.

A hot key causes three problems. On the left side of a join, its rows land in one partition, which
``skew_join`` lets Spark split. On the right side of a left join, Spark cannot split the partition, so
``salted_join`` salts the key. If the key is duplicated on both sides, the join emits every pair, which
``collapse_duplicates`` avoids by replacing duplicate rows with a single row and a count.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.literals import quoted, translate
from tillbook.operators.columns import summarise
from tillbook.storage.scratch import materialise

# A key with more rows than this is hot, and is salted into buckets of about this size.
ROWS_PER_SALT = 200_000
MAX_SALTS = 10_000

# Limits for the frequency sketches that detect hot keys: keys reported, keys tracked and sketches merged.
MAX_HOT_KEYS = 100
_TRACKED_KEYS = 1_000
_MAX_SKETCHES = 4_096

# Maximum number of 64-bit hashes to broadcast when prefiltering a table.
MAX_KEY_SET = 8_000_000

_MAX_COALESCE_PARTITIONS = 2**31 - 1
_COPIES_PER_ARRAY = 4096


def _clear_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the hash partitioning from the planner without moving any data."""
    return rows.coalesce(_MAX_COALESCE_PARTITIONS)


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join so that AQE can split skewed partitions of ``rows``, or of either side in an inner join.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and the
    next operator doesn't rely on the join's partitioning. An input that was just grouped by the
    join key, or a subsequent join or aggregation on it, silently disables the optimisation. Hiding
    the partitioning from the planner prevents this. A small ``other`` is still broadcast.
    """
    return _clear_partitioning(rows.join(_clear_partitioning(other), on, how))


def find_hot_keys(rows: DataFrame, key: str) -> dict[str | int, int]:
    """Return the most frequent keys with too many rows for one task, mapped to their number of salt buckets.

    This scans the column once and shuffles only sketches. The counts are approximate, but they
    only affect how work is distributed, never the join result.
    """
    key_values = (
        rows.selectExpr(f"{quoted(key)} AS value")
        .filter("value IS NOT NULL")
        .coalesce(_MAX_SKETCHES)
    )
    top_keys = key_values.selectExpr(
        f"approx_top_k(value, {MAX_HOT_KEYS}, {_TRACKED_KEYS})"
    ).collect()[0][0]
    return {
        value: min(ceil(count / ROWS_PER_SALT), MAX_SALTS)
        for value, count in top_keys
        if count > ROWS_PER_SALT
    }


def salted_join(
    rows: DataFrame, skewed_df: DataFrame, key: str, may_be_hot: bool = True
) -> DataFrame:
    """Left join ``rows`` to ``skewed_df``, salting any keys that are hot on the right side.

    A hot key's right-side rows are spread across salt buckets, and its left-side rows are replicated
    to every bucket. Detecting hot keys costs an extra scan of ``skewed_df``. Callers that can rule
    out skew more cheaply can skip the scan with ``may_be_hot=False``.
    """
    hot_keys = find_hot_keys(skewed_df, key) if may_be_hot else {}
    if not hot_keys:
        return skew_join(rows, skewed_df, key)
    num_salts = f"coalesce({translate(quoted(key), hot_keys)}, 1)"
    salted_df = skewed_df.selectExpr(
        "*", f"pmod(hash(*), {num_salts}) AS _salt", "true AS _found"
    )
    replicated_df = rows.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    # A hot key always matches in some salt bucket, so drop the unmatched rows produced by empty buckets.
    return (
        skew_join(replicated_df, salted_df, [key, "_salt"])
        .filter(f"_found OR {num_salts} = 1")
        .drop("_salt", "_found")
    )


def skew_and_salted_join(
    rows: DataFrame,
    other: DataFrame,
    skewed_df: DataFrame,
    key: str,
    may_be_hot: bool = True,
) -> DataFrame:
    """Apply ``skew_join`` then ``salted_join`` on one key, for ``rows`` much wider than the other inputs.

    With ``may_be_hot=False``, ``other`` and ``skewed_df`` are joined first so that ``rows`` is shuffled once.
    That needs a full outer join, whose partitions Spark cannot split, so use it only if ``skewed_df`` has no hot keys.
    """
    if may_be_hot:
        return salted_join(skew_join(rows, other, key), skewed_df, key)
    has_key = f"{quoted(key)} IS NOT NULL"
    return skew_join(
        rows, other.filter(has_key).join(skewed_df.filter(has_key), key, "full"), key
    )


def build_key_set(rows: DataFrame, column: str) -> DataFrame | None:
    """Hash a column's distinct values, including null, for ``prefilter_by_key_sets``.

    Return None if there are too many to broadcast.
    """
    hashes = materialise(
        rows.selectExpr(f"xxhash64({quoted(column)}) AS hash").distinct()
    )
    return hashes if hashes.count() <= MAX_KEY_SET else None


def prefilter_by_key_sets(rows: DataFrame, **key_sets: DataFrame | None) -> DataFrame:
    """Keep rows where any named column matches its key set, without a shuffle. False positives are possible.

    If any set was too large to broadcast, all rows are kept: filtering them with a shuffle would save nothing.
    """
    if any(hashes is None for hashes in key_sets.values()):
        return rows
    flagged_df = rows
    for column, hashes in key_sets.items():
        join_condition = F.xxhash64(column) == F.col(f"_{column}")
        flagged_df = flagged_df.join(
            F.broadcast(hashes.toDF(f"_{column}")), join_condition, "left"
        )
    return flagged_df.filter(
        " OR ".join(f"_{column} IS NOT NULL" for column in key_sets)
    ).select(*rows.columns)


def collapse_duplicates(rows: DataFrame, copies: str) -> DataFrame:
    """Deduplicate rows, storing each row's occurrence count in the column named by ``copies``."""
    return summarise(rows, rows.columns, **{copies: "count(*)"})


def expand_duplicates(rows: DataFrame, copies: str) -> DataFrame:
    """Reverse ``collapse_duplicates`` by repeating each row by its ``copies`` count, which must be at least 1.

    Rows are exploded in chunks to keep the array size bounded.
    """
    chunked_df = rows.selectExpr(
        "*", f"explode(sequence({copies}, 1, -{_COPIES_PER_ARRAY})) AS _left"
    )
    explode_expr = f"explode(array_repeat(0, CAST(least(_left, {_COPIES_PER_ARRAY}) AS int))) AS _copy"
    return chunked_df.selectExpr("*", explode_expr).drop(copies, "_left", "_copy")
