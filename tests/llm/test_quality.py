import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    documents,
    prose,
    read_sample_rows,
    split_words,
)
from tests.support import row_counts
from tillbook.llm import linear
from tillbook.llm.jobs import document_quality
from tillbook.llm.linear import platt_scaling
from tillbook.llm.quality import drop_low_quality, score_quality, train_quality_model
from tillbook.llm.samples import stratified_sample
from tillbook.llm.tables import read_table

LABELS_SCHEMA = "doc_id long, quality int"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_dup_lines = sum(
        bool(split_words(line)) and line in lines[:n] for n, line in enumerate(lines)
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_falls_back_to_heuristic_rules_without_labels(spark):
    repeated_text = prose(1, 15)
    rows = EDGE_CASE_ROWS + [
        (1, prose(2, 19)),
        (2, prose(2, 20)),
        (3, f"{repeated_text} {prose(3, 70)} {repeated_text}"),
        (4, f"{repeated_text} {prose(3, 69)} {repeated_text}"),
        (5, "a#\n \na#\r\n \na#\n\n<b>\n<b>"),
        (6, "la " * 9),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    model = train_quality_model(docs, documents(spark, [], LABELS_SCHEMA))
    expected = Counter(
        (doc_id, *expected_metrics(text), not expected_metrics(text)[-1], 0.5)
        for doc_id, text in rows
    )
    assert (
        row_counts(
            score_quality(docs, model), "doc_id", *METRIC_COLUMNS, "kept", "probability"
        )
        == expected
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row_counts(filtered_df, "doc_id", "kept")) == [
        (2, "extra"),
        (3, "extra"),
        (907, "extra"),
    ]
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels",
    [
        [(907, 1)],
        [
            (907, 1),
            (908, 0),
            (909, 0),
            (909, 1),
            (901, 0),
            (None, 1),
            (904, None),
            (905, 7),
            (5, 0),
        ],
    ],
    ids=["one kind", "odd labels"],
)
def test_probabilities_are_valid_with_few_labels(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored_rows = score_quality(
        docs,
        train_quality_model(
            docs, with_conflicting_columns(documents(spark, labels, LABELS_SCHEMA))
        ),
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.probability <= 1 for row in scored_rows)


def test_predictions_match_held_out_labels(spark, sample_data):
    docs, labels = (
        read_table(spark, str(sample_data / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id % 3 != 0"))
    scored_rows = score_quality(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), model
    ).collect()
    rows_passing_rules = [row for row in scored_rows if not row.base_failed]
    assert {row.quality for row in rows_passing_rules} == {0, 1}
    assert np.mean([row.kept == row.quality for row in rows_passing_rules]) >= 0.97
    assert (
        np.mean([(row.probability - row.quality) ** 2 for row in scored_rows]) <= 0.03
    )


@pytest.mark.parametrize("length", [99, 100, 101, 102, 1_000])
def test_blockwise_hashing_preserves_all_ngrams(monkeypatch, length):
    symbols = linear.code_points(prose(1, 300)[:length])
    single_block_features = linear.ngram_features(symbols, 4, 12)
    monkeypatch.setattr(linear, "_BLOCK_SYMBOLS", 50)
    assert all(
        map(
            np.array_equal, linear.ngram_features(symbols, 4, 12), single_block_features
        )
    )


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    is_positive = rng.random(len(margins)) < 1 / (1 + np.exp(1 - 3 * margins))
    assert platt_scaling(margins[is_positive], margins[~is_positive]) == pytest.approx(
        (3, -1), abs=0.1
    )
    assert platt_scaling([-1.0] * 6, [1.0] * 2) == (0, pytest.approx(np.log(3)))


def test_stratified_sample_is_bounded_deterministic_and_keeps_rare_labels(spark):
    rows = [(n, prose(n, 10), "rare" if n < 3 else "common") for n in range(2_000)] + [
        (0, "x" * 9_000, "rare")
    ]
    labelled_df = documents(spark, rows, "doc_id long, text string, label string")
    row_limited_sample = stratified_sample(labelled_df, 100, 16_000)
    assert {
        label: (len(texts), population)
        for label, (texts, population) in row_limited_sample.items()
    } == {"common": (50, 1_997), "rare": (3, 4)}
    assert (
        stratified_sample(labelled_df.repartition(5), 100, 16_000) == row_limited_sample
    )
    assert (
        900
        < sum(map(len, stratified_sample(labelled_df, 100, 2_000)["common"].texts))
        <= 1_000
    )


def test_document_quality_on_sample_data(spark, sample_data):
    rows = read_sample_rows(sample_data / "sf0.001", "documents", "doc_id", "text")
    scored_rows = document_quality(spark, str(sample_data / "sf0.001")).collect()
    assert Counter(tuple(row[:7]) for row in scored_rows) == Counter(
        (doc_id, *expected_metrics(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in scored_rows)
    assert 0.7 < np.mean([row.kept for row in scored_rows]) < 0.95
