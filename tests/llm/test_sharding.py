from collections import Counter
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    documents,
    uses_python_udf,
)
from tests.support import row_counts
from tillbook.llm.jobs import document_shards
from tillbook.llm.sharding import HASH_BITS, assign_shards, split_buckets

ROWS = [(n, "é" * Random(n).randrange(200)) for n in range(500)]


def split_recursively(
    entries: list[tuple[int, int]], max_bytes: int, depth: int = 0, prefix: int = 0
) -> list[tuple]:
    total_bytes = sum(size for _, size in entries)
    if total_bytes <= max_bytes or len({hash_value for hash_value, _ in entries}) == 1:
        return [(depth, prefix, total_bytes, len(entries))] if entries else []
    children = [
        [entry for entry in entries if entry[0] >> (HASH_BITS - depth - 1) & 1 == bit]
        for bit in (0, 1)
    ]
    return [
        leaf
        for bit in (0, 1)
        for leaf in split_recursively(
            children[bit], max_bytes, depth + 1, 2 * prefix + bit
        )
    ]


def test_splits_only_oversized_buckets(spark):
    rng = Random(2)
    entries = [
        (rng.getrandbits(HASH_BITS), rng.choice([0, 3, 20, 99])) for _ in range(400)
    ]
    entries += [
        (5 << 30, 80),
        (4 << 30, 80),
        (77, 5_000),
        (2**HASH_BITS - 1, 60),
        (2**HASH_BITS - 1, 60),
    ]
    buckets = split_buckets(documents(spark, entries, "hash long, n_bytes long"), 100)
    assert row_counts(buckets) == Counter(split_recursively(entries, 100))


def test_only_single_document_shards_exceed_max_bytes(spark):
    rows = ROWS + EDGE_CASE_ROWS + [(7, "one row that is a third of all")] * 260
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows)), max_bytes=2_000
    )
    assert not uses_python_udf(sharded_df)
    sharded_rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    shard_bytes = Counter()
    doc_counts = Counter(row.shard for row in sharded_rows)
    for row in sharded_rows:
        shard_bytes[row.shard] += len((row.text or "").encode())
    assert all(
        row.shard_bytes == shard_bytes[row.shard] and row.hash == "extra"
        for row in sharded_rows
    )
    assert {row.doc_id for row in sharded_rows if row.oversized} == {907, 908}
    assert all(
        size <= 2_000 or doc_counts[shard] == 1 for shard, size in shard_bytes.items()
    )
    overflow_shards = {row.shard for row in sharded_rows if row.text == rows[-1][1]}
    assert sorted(map(doc_counts.get, overflow_shards)) == [62, 66, 66, 66]


def test_documents_move_only_to_child_shards_when_corpus_grows(spark):
    before, after = (
        dict(
            row_counts(
                assign_shards(documents(spark, rows), max_bytes=6_000),
                "doc_id",
                "shard",
            ).keys()
        )
        for rows in (ROWS[:420], ROWS)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] != shard for doc_id, shard in before.items())
        < len(before) / 2
    )


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, [])).collect() == []


def test_shard_output_defaults_to_checkpoint_dir(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.001"
    result_df = document_shards(spark, str(data_dir))
    (file,) = result_df.inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file and "/shard=b/" in file
    source_df = spark.read.parquet(str(data_dir / "documents.parquet"))
    assert row_counts(spark.read.parquet(file), *source_df.columns) == row_counts(
        source_df
    )
    assert row_counts(result_df, "doc_id") == row_counts(source_df, "doc_id")
    source_df.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert document_shards(spark, str(tmp_path)).collect() == []


def test_writes_one_file_per_shard_and_fails_if_output_exists(
    spark, sample_data, tmp_path
):
    data_dir = sample_data / "sf0.001"
    output_dir = tmp_path / "shards"
    shards = {
        row.shard
        for row in document_shards(spark, str(data_dir), str(output_dir)).collect()
    }
    assert sorted(file.parent.name for file in output_dir.rglob("*.parquet")) == sorted(
        f"shard={name}" for name in shards
    )
    source_df = spark.read.parquet(str(data_dir / "documents.parquet"))
    assert row_counts(
        spark.read.parquet(str(output_dir)), *source_df.columns
    ) == row_counts(source_df)
    with pytest.raises(Exception, match="already exists"):
        document_shards(spark, str(data_dir), str(output_dir))
