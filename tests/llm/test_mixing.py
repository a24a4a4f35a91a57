from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from tests.llm.corpora import (
    with_conflicting_columns,
    documents,
    uses_python_udf,
    read_sample_rows,
    split_words,
)
from tests.support import row_counts
from tillbook.llm.jobs import source_mix
from tillbook.llm.mixing import apportion, capped_targets, cyclic_weights, mix_sources

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def sequential_quotas_reference(
    targets: dict[str, int], num_blocks: int, blocks_per_shard: int
) -> Counter:
    allocated_blocks, quotas = Counter(), Counter()
    for block_index in range(num_blocks):
        selected_source = max(
            sorted(targets),
            key=lambda source: Fraction(
                targets[source], 2 * allocated_blocks[source] + 1
            ),
        )
        allocated_blocks[selected_source] += 1
        quotas[block_index // blocks_per_shard, selected_source] += 1
    return quotas


@pytest.mark.parametrize(
    "targets",
    [
        {"a": 530, "b": 240, "c": 230},
        dict.fromkeys("abcdefg", 33),
        {"big": 5_000} | {f"s{n}": 4 for n in range(40)},
    ],
    ids=["uneven", "all tied", "one large and many tiny"],
)
def test_quotas_match_sequential_highest_quotient_allocation(spark, targets):
    targets_df = documents(
        spark,
        [(name, float(target)) for name, target in targets.items()],
        "source string, target double",
    )
    quotas = {
        (row.shard, row.source): row.blocks
        for row in apportion(targets_df, 10, 7).collect()
    }
    assert quotas == sequential_quotas_reference(
        targets, round(sum(targets.values()) / 10), 7
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sources = documents(
        spark,
        [("a", 5.0, 10), ("b", 2.0, 45), ("c", 1.0, 500)],
        f"{WEIGHTS_SCHEMA}, source_size long",
    )
    assert sorted(row_counts(capped_targets(sources, 200, 2), "source", "target")) == [
        ("a", 20),
        ("b", 90),
        ("c", 90),
    ]
    assert sorted(
        row_counts(capped_targets(sources, 9_999, 2), "source", "target")
    ) == [("a", 20), ("b", 90), ("c", 1000)]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "\uffff", "\U0001f600", None]
    docs = documents(
        spark, [(1, name, 1) for name in reversed(names * 2)], SIZED_DOCS_SCHEMA
    )
    assert row_counts(cyclic_weights(docs, (5, 2, 1))) == Counter(
        zip(names, (5, 2, 1) * 3)
    )


def test_piece_sizes_sum_to_shard_quotas_and_document_allocations(spark):
    rng = Random(1)
    rows = [
        (n, "hot" if n % 3 else rng.choice(["x", "y", None]), rng.randrange(90))
        for n in range(400)
    ]
    weights = documents(
        spark, [("hot", 6.0), ("x", 1.0), ("y", 0.5), (None, 1.0)], WEIGHTS_SCHEMA
    )
    mix = mix_sources(
        documents(spark, rows, SIZED_DOCS_SCHEMA),
        weights,
        1.5,
        3,
        block_size=8,
        shard_size=800,
    )
    size_by_shard_source = Counter()
    size_by_doc = Counter()
    for piece in mix.pieces().collect():
        assert 0 <= piece.start < piece.end <= rows[piece.doc_id][2]
        size_by_shard_source[piece.shard, piece.source] += piece.end - piece.start
        size_by_doc[piece.doc_id] += piece.end - piece.start
    assert size_by_shard_source == {
        (quota.shard, quota.source): 8 * quota.blocks for quota in mix.quotas.collect()
    }
    assert size_by_doc == Counter(
        dict(row_counts(mix.documents, "doc_id", "taken").keys())
    )
    expected_copies = Counter(
        {
            (doc_id,): int(sampled_size / rows[doc_id][2] + 0.5)
            for doc_id, sampled_size in size_by_doc.items()
        }
    )
    assert row_counts(mix.whole_documents(), "doc_id") == expected_copies


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, [(n, "a", 10) for n in range(200)], SIZED_DOCS_SCHEMA)
    weights = documents(spark, [("a", 1.0)], WEIGHTS_SCHEMA)
    baseline, repartitioned, reseeded = (
        row_counts(
            mix_sources(df, weights, 0.5, seed=seed).documents, "doc_id", "taken"
        )
        for df, seed in ((docs, 1), (docs.repartition(7), 1), (docs, 2))
    )
    assert baseline == repartitioned != reseeded


def test_returns_one_row_per_edge_case_row(spark):
    rows = [(1, "a", 10)] * 4 + [(None, "a", None), (None, "a", -3)]
    rows += [(2, "unweighted", 40), (3, None, 0), (4, "z", 10**9)]
    weights = documents(
        spark,
        [("a", 1.0), ("a", 2.0), ("z", None), (None, 1.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mix_sources(
        with_conflicting_columns(documents(spark, rows, SIZED_DOCS_SCHEMA)),
        weights,
        25e-9,
        2,
        block_size=5,
    ).documents
    assert row_counts(mixed_df, "doc_id", "size", "taken", "group") == Counter(
        [(1, 10, sampled_size, "extra") for sampled_size in (10, 10, 5, 0)]
        + [
            (doc_id, size, 0, "extra")
            for doc_id, size in ((None, 0), (None, 0), (2, 40), (3, 0), (4, 10**9))
        ]
    )


def test_small_source_meets_target_despite_size_skew(spark):
    docs = documents(spark, [(1, "a", 3), (2, "b", 5_000_000)], SIZED_DOCS_SCHEMA)
    mix = mix_sources(docs, cyclic_weights(docs, [1]), 1, 2)
    assert sorted(row_counts(mix.documents, "doc_id", "target", "taken")) == [
        (1, 6, 6),
        (2, 4_999_997, 4_999_997),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [], SIZED_DOCS_SCHEMA)
    mix = mix_sources(docs, cyclic_weights(docs, [1]))
    assert mix.documents.collect() == mix.pieces().collect() == []


def test_default_mix_meets_targets_on_sample_data(spark, sample_data):
    sf_dir = sample_data / "sf0.001"
    mixed_df = source_mix(spark, str(sf_dir))
    assert not uses_python_udf(mixed_df)
    rows = mixed_df.collect()
    word_counts = {
        doc_id: len(split_words(text))
        for doc_id, text in read_sample_rows(sf_dir, "documents", "doc_id", "text")
    }
    assert {row.doc_id: row.size for row in rows} == word_counts
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    assert sum(target for _, _, target in sources) == pytest.approx(
        1.5 * sum(word_counts.values())
    )
    target_per_weight = max(
        target / weight for (_, _, target), weight in zip(sources, (5, 2, 1) * 9)
    )
    for (source, size, target), weight in zip(sources, (5, 2, 1) * 9):
        assert size == sum(row.size for row in rows if row.source == source)
        assert target == pytest.approx(min(2 * size, weight * target_per_weight))
        assert abs(sum(row.taken for row in rows if row.source == source) - target) <= 8
