"""Partition a corpus into size-bounded shards using extendible hashing.

Each bucket holds the documents that share a hash prefix. Starting from a single bucket, only buckets
over the byte limit are split on the next bit. As the corpus grows, documents in all other buckets
therefore keep their shard assignment.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import materialize_lookup, pack_rows, unpack_rows, with_offsets
from tillbook.operators.joins import skew_join
from tillbook.storage.scratch import materialise

MAX_SHARD_BYTES = 16 * 2**20
HASH_BITS = 62

# Number of split levels resolved in one pass over the hashes.
_BITS_PER_PASS = 10
_OVERFLOW_RANGE_BITS = 16


def _hash_prefix(depth: int | str) -> Column:
    return F.expr(f"shiftright(hash, {HASH_BITS} - {depth})")


def _estimate_uniform_depth(total_bytes: int, max_bytes: int) -> int:
    """Return the depth at which buckets fit in ``max_bytes``, assuming a uniform distribution."""
    return (total_bytes // max_bytes).bit_length()


def _compute_buckets(entries: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Return the buckets that exist at the given depths, with a ``splits`` flag on those that must be split."""
    aggregations = [F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")]
    aggregations += [F.min("hash").alias("hash"), F.max("last_hash").alias("last_hash")]
    deepest_level = entries.groupBy(_hash_prefix(depths[-1]).alias("cell")).agg(
        *aggregations
    )
    levels = deepest_level.withColumn("depth", F.explode(F.lit(list(depths))))
    buckets = levels.groupBy("depth", _hash_prefix("depth").alias("prefix")).agg(
        *aggregations
    )

    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_is_splittable = F.min("hash").over(sibling_window) < F.max("last_hash").over(
        sibling_window
    )
    parent_needs_split = (
        F.sum("bytes").over(sibling_window) > max_bytes
    ) & parent_is_splittable
    needs_split = (F.col("bytes") > max_bytes) & (F.col("hash") < F.col("last_hash"))
    existing_buckets = buckets.withColumn(
        "exists", (F.col("depth") == 0) | parent_needs_split
    ).filter(F.col("exists"))
    return existing_buckets.select(
        "depth", "prefix", "bytes", "rows", needs_split.alias("splits")
    )


def split_buckets(entries: DataFrame, max_bytes: int) -> DataFrame:
    """Return the non-empty leaf buckets (depth, prefix, bytes, rows) for rows of ``hash`` and ``n_bytes``.

    A bucket stays over the limit only if all its rows have the same hash. The first pass goes slightly
    past the estimated uniform depth; later passes process only rows in buckets that are still too large.
    """
    pending = materialise(entries.selectExpr("hash", "n_bytes AS bytes"))
    total_bytes = pending.select(F.sum("bytes")).first()[0] or 0
    depths = range(
        min(_estimate_uniform_depth(total_bytes, max_bytes) + 2, HASH_BITS) + 1
    )
    leaf_buckets = []
    while True:
        buckets = materialise(
            _compute_buckets(
                pending.selectExpr("*", "hash AS last_hash", "1L AS rows"),
                depths,
                max_bytes,
            )
        )
        leaf_buckets.append(buckets.filter("NOT splits").drop("splits"))
        buckets_to_split = buckets.filter(
            F.col("splits") & (F.col("depth") == depths[-1])
        )
        if buckets_to_split.isEmpty():
            return reduce(DataFrame.unionByName, leaf_buckets)
        pending = materialise(
            skew_join(
                pending,
                buckets_to_split,
                _hash_prefix(depths[-1]) == F.col("prefix"),
                "left_semi",
            )
        )
        depths = range(depths.stop, min(depths.stop + _BITS_PER_PASS, HASH_BITS + 1))


def _build_bucket_directory(buckets: DataFrame, depth: int) -> DataFrame:
    """Index buckets by the first ``depth`` hash bits. Shallower buckets span several slots; deeper ones share a slot."""
    depth_diff = f"({depth} - depth)"
    slot_range = f"sequence(shiftleft(prefix, {depth_diff}), shiftleft(prefix + 1, {depth_diff}) - 1)"
    slot_expr = f"explode(IF({depth_diff} >= 0, {slot_range}, array(shiftright(prefix, -{depth_diff})))) AS slot"
    bucket_slots = buckets.selectExpr("struct(*) AS bucket", slot_expr)
    return bucket_slots.groupBy("slot").agg(F.collect_list("bucket").alias("buckets"))


def _assign_overflow_pages(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Pack rows with identical hashes into overflow pages of their bucket, filling each page in turn."""
    numbered = materialise(
        duplicates.withColumn("number", F.monotonically_increasing_id())
    )
    with_range_ids = numbered.withColumn(
        "stretch", F.shiftright("number", _OVERFLOW_RANGE_BITS)
    )
    rows_per_page = f"greatest({max_bytes} DIV greatest(n_bytes, 1), 1)"
    return (
        with_offsets(with_range_ids, F.lit(1), ["hash"], ["number"])
        .withColumn("page", F.expr(f"offset DIV {rows_per_page}"))
        .withColumn(
            "shard_bytes",
            F.expr(
                f"n_bytes * least({rows_per_page}, bucket.rows - page * {rows_per_page})"
            ),
        )
        .drop("number", "stretch", "offset")
    )


def assign_shards(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) to a shard with at most ``max_bytes`` of UTF-8 text.

    Adds the columns n_bytes, shard ("b", the bucket's hash prefix, and "-1", "-2"... for overflow pages),
    depth (the prefix length in bits), shard_bytes and oversized. A text that exceeds the limit by itself
    is not split and gets its own shard, flagged as oversized. ID and text are hashed together, so null and
    duplicate IDs do not cause skew; duplicate rows that don't fit in one shard go to overflow pages. A null
    text counts as zero bytes. Other columns are preserved unless their names collide with an added column.
    Empty input returns an empty DataFrame.
    """
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    hashed = pack_rows(
        docs,
        hash=F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - HASH_BITS
        ),
        n_bytes=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
    )
    buckets = split_buckets(hashed, max_bytes)
    total_bytes, has_overflow = buckets.selectExpr(
        "nvl(sum(bytes), 0)", f"any(bytes > {max_bytes} AND rows > 1)"
    ).first()

    depth = _estimate_uniform_depth(total_bytes, max_bytes)
    joined = skew_join(
        hashed.withColumn("slot", _hash_prefix(depth)),
        materialize_lookup(_build_bucket_directory(buckets, depth)),
        "slot",
    )
    matching_bucket = F.expr(
        f"filter(buckets, b -> b.prefix = shiftright(hash, {HASH_BITS} - b.depth))[0]"
    )
    bucketed = joined.select("row", "hash", "n_bytes", matching_bucket.alias("bucket"))
    paged = bucketed.selectExpr("*", "0L AS page", "bucket.bytes AS shard_bytes")
    if has_overflow:
        is_overflow = F.expr(f"bucket.bytes > {max_bytes} AND bucket.rows > 1")
        paged = paged.filter(~is_overflow).unionByName(
            _assign_overflow_pages(bucketed.filter(is_overflow), max_bytes)
        )

    prefix_bits = "substr(bin(shiftleft(1L, bucket.depth) + bucket.prefix), 2)"
    sharded = paged.selectExpr(
        "*",
        f"concat('b', {prefix_bits}, IF(page = 0, '', concat('-', page))) AS shard",
        "bucket.depth AS depth",
        f"shard_bytes > {max_bytes} AS oversized",
    )
    return unpack_rows(sharded, "n_bytes", "shard", "depth", "shard_bytes", "oversized")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per shard under ``shard=<name>`` in a new directory, and read the result back."""
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "doc_id"
    ).write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
