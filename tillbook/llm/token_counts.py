"""Count tokens without encoding whole documents.

A tokenizer splits text into pre-tokens and encodes each one independently. Each distinct pre-token
in the corpus is therefore encoded once, and a document's token count is the sum of frequency times
piece count over its pre-tokens. Documents are never materialised as token ID sequences.

Word frequencies are skewed, and so is the join between documents and piece counts. Frequent pre-tokens
are therefore broadcast, up to a size limit, for a map-side join; only the rare ones are shuffled.
"""

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import annotate_text, iter_batch_slices, encode_utf8
from tillbook.llm.vocabularies import Splitter, Vocabulary
from tillbook.operators.joins import skew_join
from tillbook.storage.scratch import materialise

FREQUENT_BYTES = 32 * 2**20

# Memory overhead per pre-token in a Python dict, excluding its characters.
_ENTRY_BYTES = 90
# A task flushes its partial counts once it has seen this many distinct pre-tokens.
_MAX_COUNTED = 2**18


def _count_pre_token_frequencies(docs: DataFrame, split: Splitter) -> DataFrame:
    def to_record_batch(counts: Counter) -> pa.RecordBatch:
        columns = [
            pa.array(list(counts), pa.string()),
            pa.array(list(counts.values()), pa.int64()),
        ]
        return pa.record_batch(columns, ["pre_token", "frequency"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch_slice in (
            batch_slice
            for batch in batches
            for batch_slice in iter_batch_slices(batch[0])
        ):
            for text in batch_slice.to_pylist():
                counts.update(split(text.decode(errors="replace")))
            if len(counts) >= _MAX_COUNTED:
                yield to_record_batch(counts)
                counts.clear()
                pa.default_memory_pool().release_unused()
        yield to_record_batch(counts)

    partial_counts = docs.select(encode_utf8("text").alias("text")).mapInArrow(
        count_partition, "pre_token string, frequency long"
    )
    return partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )


class _SerializedFunction:
    """A cloudpickle wrapper that makes a function broadcastable. It deserialises to the function itself."""

    def __init__(self, function: Callable):
        self._pickled = cloudpickle.dumps(function)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def _with_piece_counts(
    pre_tokens: DataFrame, piece_counter: Callable[[str], int]
) -> DataFrame:
    # Broadcast the tokenizer model so that it is built once per worker rather than once per task.
    broadcast_counter = pre_tokens.sparkSession.sparkContext.broadcast(
        _SerializedFunction(piece_counter)
    )

    @F.arrow_udf("long")
    def count_pieces(batch: pa.Array) -> pa.Array:
        return pa.array(map(broadcast_counter.value, batch.to_pylist()), pa.int64())

    return pre_tokens.withColumn("pieces", count_pieces("pre_token"))


def build_pre_token_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct pre_token with its corpus frequency and piece count."""
    return _with_piece_counts(
        _count_pre_token_frequencies(docs, vocabulary.split), vocabulary.pieces
    )


def _find_frequency_threshold(pre_tokens: DataFrame, max_bytes: int) -> int:
    """Find the lowest frequency cutoff at which the pre-tokens fit in ``max_bytes``, using a histogram of under 256 rows."""
    histogram = pre_tokens.groupBy(F.floor(F.log2("frequency") * 4).alias("band")).agg(
        F.min("frequency"), F.sum(F.octet_length("pre_token") + _ENTRY_BYTES)
    )
    threshold = 2**63 - 1
    for _, min_frequency, bin_bytes in sorted(histogram.collect(), reverse=True):
        max_bytes -= bin_bytes
        if max_bytes < 0:
            break
        threshold = min_frequency
    return threshold


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, max_broadcast_bytes: int = FREQUENT_BYTES
) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens for each row of ``docs`` (doc_id, text).

    Counts match the tokenizer library's output for the whole text, excluding BOS and EOS tokens.
    Null and empty texts have zero tokens. IDs may be null or duplicated, other columns are ignored, and empty
    input returns an empty DataFrame. ``max_broadcast_bytes`` caps the broadcast size without affecting the result.
    """
    pre_tokens = materialise(build_pre_token_table(docs, vocabulary))
    is_frequent = F.col("frequency") >= _find_frequency_threshold(
        pre_tokens, max_broadcast_bytes
    )
    columns = (
        pre_tokens.filter(is_frequent)
        .select("pre_token", "pieces")
        .toArrow()
        .to_pydict()
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        dict(zip(columns["pre_token"], columns["pieces"]))
    )
    split = vocabulary.split

    def count_frequent_tokens(text: bytes) -> tuple:
        get_piece_count = broadcast_lookup.value.get
        token_count = 0
        rare_frequencies = []
        for pre_token, frequency in Counter(
            split(text.decode(errors="replace"))
        ).items():
            if (piece_count := get_piece_count(pre_token)) is None:
                rare_frequencies.append((pre_token, frequency))
            else:
                token_count += frequency * piece_count
        return len(text), token_count, rare_frequencies

    doc_counts = annotate_text(
        docs.select("doc_id", "text"),
        count_frequent_tokens,
        "n_bytes long, known long, rare map<string, long>",
    )
    doc_counts = materialise(
        doc_counts.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    rare_pre_tokens = doc_counts.select(
        "row", F.explode("rare").alias("pre_token", "frequency")
    )
    rare_with_pieces = skew_join(
        rare_pre_tokens,
        pre_tokens.filter(~is_frequent).drop("frequency"),
        "pre_token",
        "inner",
    )
    rare_counts = rare_with_pieces.groupBy("row").agg(
        F.expr("sum(frequency * pieces) AS rest")
    )
    return doc_counts.join(rare_counts, "row", "left").selectExpr(
        "doc_id", "n_bytes", "known + nvl(rest, 0) AS n_tokens"
    )
