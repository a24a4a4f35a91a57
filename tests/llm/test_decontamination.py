import re
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    with_conflicting_columns,
    documents,
    prose,
    uses_python_udf,
    read_sample_rows,
)
from tests.support import row_counts
from tillbook.llm.decontamination import (
    PositionalIndex,
    measure_contamination,
    drop_contaminated,
)
from tillbook.llm.jobs import benchmark_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def sliding_window_reference(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, words in ((item_id, terms(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 10], set()).update(
                [str(item_id)] * (item_id is not None)
            )
    results = []
    for doc_id, words in ((doc_id, terms(text)) for doc_id, text in rows):
        hit_positions, matched_item_ids = set(), set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if words[start : start + width] in ngram_index:
                    hit_positions.update(range(start, start + width))
                    matched_item_ids |= ngram_index[words[start : start + width]]
        results.append(
            (doc_id, len(words), len(hit_positions), tuple(sorted(matched_item_ids)))
        )
    return results


def test_contamination_matches_sliding_window_reference(spark):
    long_text = prose(5, 30)
    short_text = "Just three, words"
    items = [
        (10, long_text),
        (9, long_text),
        (2, short_text),
        (3, None),
        (4, "?!"),
        (5, "la " * 12),
        (None, "id"),
        (6, "é İ"),
    ]
    rows = EDGE_CASE_ROWS + [
        (1, f"{prose(6, 70)} {long_text.upper().replace(' ', ' -_ ')} {prose(7, 5)}"),
        (2, " ".join(long_text.split()[4:13])),
        (3, " ".join(long_text.split()[20:])),
        (4, "just three\nWORDS; just three just three words"),
        (5, "la " * 3_000),
        (6, "É i\u0307 É İ"),
        (7, prose(8, 40_000) + " " + long_text),
    ]
    results = measure_contamination(
        with_conflicting_columns(documents(spark, rows)),
        with_conflicting_columns(documents(spark, items, BENCHMARK_SCHEMA)),
    ).collect()
    assert Counter((*row[:3], tuple(row.item_ids)) for row in results) == Counter(
        sliding_window_reference(rows, items)
    )
    assert {(1, 30), (2, 0), (3, 10), (4, 6), (5, 3_000), (6, 0)} <= {
        (row.doc_id, row.n_hit) for row in results
    }


@pytest.mark.parametrize(("slop", "rarest"), [(0, 1), (3, 2), (63, 4)])
def test_positional_index_returns_all_proximity_matches(spark, slop, rarest):
    rows = [(n, prose(n, 200, vocabulary=6)) for n in range(4)]
    phrases = [terms(prose(n, n % 5 + 1, vocabulary=7)) for n in range(20, 32)]
    expected = set()
    for (doc_id, words), phrase in (
        ((n, terms(text)), phrase) for n, text in rows for phrase in phrases
    ):
        for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
            remaining_positions = iter(
                range(start, min(start + len(phrase) + slop, len(words)))
            )
            positions = [
                next((pos for pos in remaining_positions if words[pos] == term), None)
                for term in phrase
            ]
            if None not in positions:
                expected.add(
                    (
                        doc_id,
                        phrase,
                        start,
                        positions[-1] + 1,
                        positions[-1] + 1 - start - len(phrase),
                    )
                )
    queries_df = documents(
        spark, [(list(phrase),) for phrase in phrases], "phrase array<string>"
    )
    matches = (
        PositionalIndex.build(documents(spark, rows))
        .search(queries_df, slop, rarest)
        .collect()
    )
    assert Counter(
        (match.doc.doc_id, tuple(match.phrase), *match[2:]) for match in matches
    ) == Counter(expected)


def test_passage_with_inserted_word_is_only_a_near_match(spark):
    benchmark_df = documents(spark, [(7, "a b c d e f g h i j")], BENCHMARK_SCHEMA)
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, "a b c d e so f g h i j"), (2, "a b c d e f g h i j"), (2, None)],
        )
    )
    results = (
        measure_contamination(docs, benchmark_df, slop=1)
        .filter("n_words > 0")
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row) for row in results] == [
        (1, 11, 0, [], ["7"]),
        (2, 10, 10, ["7"], []),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert row_counts(clean_df, "doc_id", "text") == Counter(
        [(1, "a b c d e so f g h i j"), (2, None)]
    )


def test_handles_empty_tables(spark):
    assert (
        measure_contamination(
            documents(spark, []), documents(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert measure_contamination(
        documents(spark, [(1, "a")]), documents(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(1, 1, 0, [], [])]


def test_contamination_matches_reference_on_sample_data(spark, sample_data):
    sf_dir = sample_data / "sf0.01"
    tables = read_sample_rows(sf_dir, "documents", "doc_id", "text"), read_sample_rows(
        sf_dir, "benchmark", "item_id", "text"
    )
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in sliding_window_reference(*tables)
    )
    result_df = benchmark_contamination(spark, str(sf_dir))
    assert not uses_python_udf(result_df)
    assert any(row[-1] for row in expected)
    assert row_counts(result_df.drop("n_near_items")) == expected
