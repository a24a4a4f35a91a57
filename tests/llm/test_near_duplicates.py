from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    with_conflicting_columns,
    documents,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import row_counts
from tillbook.llm import near_duplicates as module
from tillbook.llm.components import connected_components
from tillbook.llm.jobs import near_duplicate_groups
from tillbook.llm.minhash import OnePermutationHasher, choose_lsh_bands
from tillbook.llm.near_duplicates import drop_near_duplicates, near_duplicates


def all_pairs_reference(rows: list[tuple], width: int) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        shingle_sets.append(
            {tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return Counter(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(0, len(words), 3)] = rng.choice(["this", "that"])
    return " ".join(words)


@pytest.mark.parametrize(("width", "block_shingles"), [(2, 2**18), (5, 3_000)])
def test_finds_all_duplicates_in_dense_cluster_near_threshold(
    spark, width, block_shingles
):
    rng = Random(width)
    base_text = prose(2, 48 if width == 2 else 150)
    rows = [
        (n, apply_random_edits(base_text, rng.randint(2, 6), rng)) for n in range(300)
    ]
    expected = all_pairs_reference(rows, width)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 280
    assert (
        row_counts(
            near_duplicates(
                documents(spark, rows), width, block_shingles=block_shingles
            )
        )
        == expected
    )


def test_prunes_documents_sharing_only_a_long_passage_before_tiling(spark, monkeypatch):
    tiled_row_counts = []
    original_tiles = module._tiles

    def spy_on_tiles(members, block_shingles):
        tiled_row_counts.append(members.count())
        return original_tiles(members, block_shingles)

    monkeypatch.setattr(module, "_tiles", spy_on_tiles)
    rows = [(n, f"{prose(0, 100)} {prose(1 + n, 16)}") for n in range(600)]
    assert all(
        row.kept
        for row in near_duplicates(
            documents(spark, rows), block_shingles=2_000
        ).collect()
    )
    assert tiled_row_counts[0] < len(rows) / 10


def test_handles_transitive_matches_exact_threshold_and_edge_case_rows(spark):
    words = [f"t{n}" for n in range(400)]
    chain = [
        (100 + 37 * step % 40, " ".join(words[5 * step : 5 * step + 60]))
        for step in range(40)
    ]
    at_threshold = [
        (1, "a b c d e f"),
        (2, "A b c d e"),
        (3, "u v w x y"),
        (4, "u v w x"),
        (None, "u v w x"),
    ]
    rows = chain + at_threshold + EDGE_CASE_ROWS
    actual = row_counts(
        near_duplicates(with_conflicting_columns(documents(spark, rows)), width=2)
    )
    assert actual == all_pairs_reference(rows, 2)
    assert {
        (2, 4, 1, False),
        (4, 3, 4, True),
        (139, 59, 100, False),
        (902, 0, 902, True),
    } <= actual.keys()


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = prose(3, 200)
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (9, text.upper()),
        (3, None),
        (4, None),
        (6, "other"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [rows[1], *rows[4:]]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_groups_match_all_pairs_reference_on_sample_data(spark, sample_data):
    rows = read_sample_rows(sample_data / "sf0.001", "documents", "doc_id", "text")
    assert row_counts(
        near_duplicate_groups(spark, str(sample_data / "sf0.001"))
    ) == all_pairs_reference(rows, 2)


@pytest.mark.parametrize("size", [5, 50, 2_000])
def test_signatures_estimate_jaccard_similarity_even_when_most_bins_are_empty(size):
    hasher = OnePermutationHasher(*choose_lsh_bands(0.8))
    rng = np.random.default_rng(size)
    estimates = []
    for _ in range(300):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        superset = np.sort(union)
        subset = np.sort(union[size // 5 :])
        assert set(hasher.signature(subset)) <= set(subset)
        assert (hasher.sketch(superset)[2] == hasher.sketch(subset)[2]).any()
        estimates.append(
            np.mean(hasher.signature(superset) == hasher.signature(subset))
        )
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


def test_connected_components_handles_long_path_large_star_and_self_loop(spark):
    path = Random(4).sample(range(1, 200), 199)
    edges = [
        *pairwise(path),
        *((2_000, leaf) for leaf in range(1_000, 2_000)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = (
        [(n, 1) for n in range(2, 200)]
        + [(n, 1_000) for n in range(1_001, 2_001)]
        + [(601, 600)]
    )
    assert row_counts(
        connected_components(documents(spark, edges, "a long, b long"))
    ) == Counter(expected)
