from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    documents,
    prose,
    split_words,
)
from tillbook.llm.tables import read_table
from tillbook.storage.scratch import materialise

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_QUESTION = prose(77, 25)


def generate_spam(seed: int) -> str:
    """Generate synthetic spam that passes the quality rules, so only the classifier can reject it."""
    return prose(seed, 80).upper().replace(" ", "!! ")


def write_corpus(spark, output_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, ("a", "b", None)[i % 3], None)
        for i, (doc_id, text) in enumerate(texts)
    ]
    tables = {
        "documents": with_conflicting_columns(documents(spark, rows, DOCUMENTS_SCHEMA)),
        "labels": documents(spark, labels, "doc_id long, quality int"),
        "benchmark": documents(
            spark,
            [(1, BENCHMARK_QUESTION)] if texts else [],
            "item_id long, text string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_stage_drops_exactly_the_expected_rows(spark, tmp_path):
    clean = [(n, prose(200 + n, 150)) for n in range(90)]
    spam = [(n, generate_spam(n)) for n in range(100, 130)]
    duplicates = [
        (200, clean[0][1]),
        (201, clean[1][1] + " and more"),
        clean[2],
        (None, clean[3][1]),
    ]
    contaminated = [(300, f"{prose(300, 100)} {BENCHMARK_QUESTION} {prose(301, 50)}")]
    labels = [(n, 1) for n, _ in clean[:60]] + [(n, 0) for n, _ in spam[:20]]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        clean + spam + duplicates + contaminated + EDGE_CASE_ROWS,
        labels,
    )

    docs = read_table(spark, corpus_dir, "documents")
    stage_outputs = {}
    schema = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        docs = materialise(stage(spark, docs, corpus_dir))
        stage_outputs[name] = docs.collect()

    def count_output_rows(stage_name: str) -> Counter:
        return Counter((row.doc_id, row.text) for row in stage_outputs[stage_name])

    clean += [row for row in EDGE_CASE_ROWS if row[0] == 907]
    assert count_output_rows("quality") == Counter(clean + duplicates + contaminated)
    assert count_output_rows("near_duplicates") == Counter(clean + contaminated)
    assert count_output_rows("decontamination") == Counter(clean)
    assert (
        count_output_rows("sharding")
        == count_output_rows("mixing")
        <= Counter(clean * 2)
    )
    word_counts = {name: Counter() for name in ("decontamination", "mixing")}
    for name, counts_by_source in word_counts.items():
        for row in stage_outputs[name]:
            counts_by_source[row.source] += len(split_words(row.text))
    assert word_counts["mixing"]["a"] == pytest.approx(
        2 * word_counts["decontamination"]["a"], abs=150
    )
    assert {row.shard for row in stage_outputs["sharding"]} == {"b"}


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
