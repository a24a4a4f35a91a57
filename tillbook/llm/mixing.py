"""Mix sources to target weights using Sainte-Laguë apportionment.

The mix is a sequence of fixed-size token blocks, split into shards. A source's k-th block has the
quotient ``target / (2k - 1)``, and blocks are allocated in descending quotient order. This gives each
shard integer quotas, and because allocations never decrease as the mix grows, rounding errors don't
accumulate across shards. Each source fills its blocks from its documents in a seeded order, and starts
a new epoch when they are exhausted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import materialize_lookup, pack_rows, unpack_rows, with_offsets
from tillbook.operators.joins import skew_join
from tillbook.storage.scratch import materialise

SHARD_SIZE = 2**20
MAX_BLOCK_SIZE = 1024
# The block size shrinks until the smallest target spans this many blocks, keeping every source close to its target.
MIN_BLOCKS = 256

_SHARDS_PER_ARRAY = 1024


@dataclass(frozen=True)
class MixPlan:
    """The shard quotas and per-document token allocations for a mix.

    ``quotas`` has one row per source in each shard: shard, source, first_block, blocks.
    ``documents`` has every input row plus source_size, target, offset (its token offset in the
    source's seeded order) and taken (the tokens it contributes to the mix, including repeats).
    """

    quotas: DataFrame
    documents: DataFrame
    block_size: int
    blocks_per_shard: int

    def pieces(self) -> DataFrame:
        """Return the document token ranges assigned to each shard: shard, source, doc_id, epoch, start, end."""
        bin_size = self.block_size * self.blocks_per_shard
        bin_expr = (
            f"explode(sequence(low DIV {bin_size}, (high - 1) DIV {bin_size})) AS lap"
        )
        doc_epochs = self.documents.filter("taken > 0").selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "offset",
            "taken",
            "explode(sequence(0L, (taken - 1) DIV size)) AS epoch",
        )
        doc_ranges = doc_epochs.selectExpr(
            "doc_id",
            "source",
            "epoch",
            "epoch * source_size + offset AS low",
            "epoch * source_size + offset + least(size, taken - epoch * size) AS high",
        )
        shard_ranges = self.quotas.selectExpr(
            "shard",
            "source",
            f"first_block * {self.block_size} AS low",
            f"(first_block + blocks) * {self.block_size} AS high",
        )
        # Binned range join: to avoid duplicates, match only in the bin (lap) where the overlap starts.
        overlap = F.expr(
            "s.source <=> d.source AND s.lap = d.lap AND s.low < d.high AND d.low < s.high"
            f" AND greatest(s.low, d.low) DIV {bin_size} = s.lap"
        )
        joined = skew_join(
            doc_ranges.selectExpr("*", bin_expr).alias("s"),
            shard_ranges.selectExpr("*", bin_expr).alias("d"),
            overlap,
            "inner",
        )
        return joined.selectExpr(
            "shard",
            "s.source",
            "doc_id",
            "epoch",
            "greatest(s.low, d.low) - s.low AS start",
            "least(s.high, d.high) - s.low AS end",
        )

    def whole_documents(self) -> DataFrame:
        """Return each row of ``documents`` once per occurrence in the mix, rounding partial copies half up."""
        copies = F.expr("CAST(round(taken / size) AS int)")
        packed = pack_rows(self.documents.filter("taken > 0"), copies=copies)
        return unpack_rows(
            packed.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
        )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows by cycling ``pattern`` over the sources in code point order, nulls last."""
    by_name = F.col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(by_name)
    ranked = with_offsets(
        materialise(sources.withColumn("stretch", F.spark_partition_id())),
        F.lit(1),
        [],
        [by_name],
    )
    weight = F.get(
        F.lit([float(value) for value in pattern]),
        (F.col("offset") % len(pattern)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def capped_targets(
    sources: DataFrame, token_budget: float, max_epochs: int
) -> DataFrame:
    """Add ``target``: the token budget split by ``weight``, capped at ``max_epochs`` times ``source_size``.

    Tokens above a source's cap are redistributed among the other sources until none exceeds its cap.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        capped_tokens, uncapped_weight = sources.select(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (token_budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * scale)
            )
        scale = next_scale


def _choose_block_size(targets: DataFrame) -> int:
    min_target = targets.filter("target > 0").select(F.min("target")).first()[0] or 0
    return min(
        2 ** max(int(min_target / MIN_BLOCKS).bit_length() - 1, 0), MAX_BLOCK_SIZE
    )


def apportion(targets: DataFrame, block_size: int, blocks_per_shard: int) -> DataFrame:
    """Compute quotas (shard, source, first_block, blocks) from (source, target) rows, breaking ties by source.

    The cumulative allocation at the end of each shard is computed independently, so shards can run in parallel.
    With n sources and h blocks so far, a source gets at least its rounded share of h - n blocks and at most
    that of h + n blocks. Only the quotients between these bounds, about 2n per shard, need to be ranked.
    """
    active_sources = targets.filter("target > 0").select("source", "target")
    num_sources, total = active_sources.selectExpr(
        "count(*)", "coalesce(sum(target), 0D)"
    ).first()
    num_blocks = round(round(total, 3) / block_size) or min(num_sources, 1)
    last_shard = max(ceil(num_blocks / blocks_per_shard) - 1, 0)

    bounds = (
        active_sources.selectExpr(
            "*", f"explode(sequence(0L, {last_shard}L, {_SHARDS_PER_ARRAY}L)) AS low"
        )
        .repartition("source", "low")
        .selectExpr(
            "*",
            f"explode(sequence(low, least(low + {_SHARDS_PER_ARRAY - 1}, {last_shard}L))) AS shard",
        )
        .withColumn(
            "house", F.least((F.col("shard") + 1) * blocks_per_shard, F.lit(num_blocks))
        )
        .withColumn(
            "sure",
            F.floor(
                F.col("target")
                / total
                * F.greatest(F.col("house") - num_sources, F.lit(0))
                + 0.5
            ),
        )
        .withColumn(
            "most",
            F.floor(F.col("target") / total * (F.col("house") + num_sources) + 0.5),
        )
        .withColumn(
            "vacant", F.col("house") - F.sum("sure").over(Window.partitionBy("shard"))
        )
    )
    quotient = F.col("target") / (2 * F.col("block") - 1)
    by_quotient = Window.partitionBy("shard").orderBy(
        quotient.desc_nulls_last(), F.col("source").asc_nulls_last()
    )
    cumulative = (
        bounds.selectExpr(
            "*",
            "explode_outer(IF(most > sure, sequence(sure + 1, most), NULL)) AS block",
        )
        .withColumn(
            "won",
            F.col("block").isNotNull()
            & (F.row_number().over(by_quotient) <= F.col("vacant")),
        )
        .groupBy("shard", "source")
        .agg((F.max("sure") + F.count_if("won")).alias("held"))
    )
    # A source's cumulative block count at the end of one shard is its starting offset in the next.
    offsets = cumulative.selectExpr(
        "source", "stack(2, shard, 0L, held, shard + 1, held, 0L) AS (shard, low, high)"
    )
    quotas = offsets.groupBy("shard", "source").agg(
        F.max("low").alias("first_block"),
        (F.max("high") - F.max("low")).alias("blocks"),
    )
    return quotas.filter("blocks > 0")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_size: int | None = None,
    shard_size: int = SHARD_SIZE,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the tokens in ``docs`` (doc_id, source, size) using ``weights`` (source, weight).

    Sizes are in tokens. ``block_size`` defaults to the largest power of two that suits the smallest target.
    No document is sampled more than ``max_epochs`` times, so a capped source's last block may be incomplete.
    A null source is treated like any other. Sources without a positive weight contribute no tokens, and
    duplicate weight rows are summed. Null or negative sizes count as 0. Every row is a separate document, even
    if its id is null or duplicated. Other columns pass through unless they collide with an output column.
    Empty input produces an empty plan.
    """
    if (
        budget < 0
        or min(max_epochs, shard_size, 1 if block_size is None else block_size) < 1
    ):
        raise ValueError(
            "the budget can't be negative, and epochs, blocks and shards must be at least 1"
        )
    # Wrap the source in a struct to make the join key null-safe.
    join_key = F.struct("source")
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    packed = pack_rows(
        docs, group=join_key, size=size, draw=F.xxhash64("doc_id", size, F.lit(seed))
    )

    source_weights = (
        weights.filter("weight > 0")
        .groupBy(join_key.alias("group"))
        .agg(F.sum("weight").alias("weight"))
    )
    sizes = packed.groupBy("group").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    sources = materialise(
        sizes.join(source_weights, "group", "left").withColumn(
            "weight", F.expr("nvl(double(weight), 0)")
        )
    )
    total_tokens, max_source_rows = sources.selectExpr(
        "nvl(sum(source_size), 0)", "nvl(max(rows), 0)"
    ).first()

    targets = capped_targets(sources, budget * total_tokens, max_epochs)
    block_size = block_size or min(_choose_block_size(targets), shard_size)
    blocks_per_shard = ceil(shard_size / block_size)
    quotas = materialise(
        apportion(
            targets.select("group.source", "target"), block_size, blocks_per_shard
        )
    )
    allocations = quotas.groupBy(join_key.alias("group")).agg(
        (F.sum("blocks") * block_size).alias("granted")
    )
    source_plans = targets.join(allocations, "group", "left").selectExpr(
        "group",
        "source_size",
        "target",
        f"least(nvl(granted, 0), source_size * {max_epochs}) AS granted",
    )

    # Split a source of n documents into about sqrt(n) range buckets of sqrt(n) each; this doesn't affect the order.
    bucket = F.shiftright("draw", 63 - max_source_rows.bit_length() // 2)
    doc_offsets = with_offsets(
        packed.withColumn("stretch", bucket),
        F.col("size"),
        ["group"],
        ["draw", "row.doc_id"],
    )
    taken_expr = "IF(size = 0, 0, granted DIV source_size * size + least(size, greatest(granted % source_size - offset, 0)))"
    planned = skew_join(
        doc_offsets, materialize_lookup(source_plans), "group"
    ).withColumn("taken", F.expr(taken_expr))
    documents = unpack_rows(planned, "size", "source_size", "target", "offset", "taken")
    return MixPlan(quotas, documents, block_size, blocks_per_shard)
