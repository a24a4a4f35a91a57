from random import Random
from zlib import crc32

import numpy as np

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    documents,
    read_sample_rows,
)
from tests.support import row_counts
from tillbook.llm.jobs import document_languages
from tillbook.llm.languages import identify_languages, train_language_model

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages. The three with Nordic codes differ by a single syllable.
SYLLABLES = {
    "da": "sk en et or de hv",
    "no": "sk en et or de kj",
    "sv": "sk en et or de äk",
    "it": "zi one la mi ta re",
    "xx": "щи да ко му ль ня",
}


def generate_text(language: str, seed: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(25)
    )


def test_distinguishes_similar_languages_within_family(spark):
    rows = [
        (n, generate_text(language, n), language)
        for n, language in enumerate([*SYLLABLES] * 60)
    ]
    model = train_language_model(documents(spark, rows[:200], LABELLED_DOCS_SCHEMA))
    assert [
        (family.name, family.languages, family.pair_weights.shape[1])
        for family in model.families
    ] == [
        ("germanic", ("da", "no", "sv"), 3),
        ("romance", ("it",), 0),
        ("xx", ("xx",), 0),
    ]
    predictions = identify_languages(
        documents(spark, rows[200:], LABELLED_DOCS_SCHEMA), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )
    ambiguous_prediction = identify_languages(
        documents(spark, [(1, "sken etor de orsk enet")]), model
    ).first()
    assert ambiguous_prediction.family == "germanic"
    assert ambiguous_prediction.score < min(row.score for row in predictions)


def test_language_variants_use_base_language_family(spark):
    tags = {"da": "DA", "no": "no-NO", "sv": "sv_FI", "it": "xx-Latn", "xx": "xx-Cyrl"}
    rows = [
        (n, generate_text(language, n), tags[language])
        for n, language in enumerate([*SYLLABLES] * 50)
    ]
    model = train_language_model(documents(spark, rows[:200], LABELLED_DOCS_SCHEMA))
    assert {family.name: family.languages for family in model.families} == {
        "germanic": ("DA", "no-NO", "sv_FI"),
        "xx": ("xx-Cyrl", "xx-Latn"),
    }
    assert all(model.identify(text.encode())[0] == tag for _, text, tag in rows[200:])


def test_handles_edge_case_rows(spark):
    rows = [(*row, "en") for row in EDGE_CASE_ROWS] + [
        (1, "12 + ½ _ \U0001f600", "fr"),
        (2, "商", None),
        (3, "ñu ñu", "es"),
    ]
    docs = with_conflicting_columns(documents(spark, rows, LABELLED_DOCS_SCHEMA))
    predictions = identify_languages(docs, train_language_model(docs)).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(char.isalpha() for char in row.text or "")
        assert row.lang_pred in (("en", "es") if has_letter else ("und",))
        assert 0 <= row.score <= has_letter


def test_single_language_and_empty_models_return_constant_predictions(spark):
    docs = documents(spark, [(1, "some words", "en")], LABELLED_DOCS_SCHEMA)
    assert row_counts(
        identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
    ) == {("en", 1): 1}
    empty_model = train_language_model(docs.filter("false"))
    assert row_counts(identify_languages(docs, empty_model), "lang_pred", "score") == {
        ("und", 0): 1
    }
    assert identify_languages(docs.filter("false"), empty_model).collect() == []


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_data, tmp_path
):
    rows = read_sample_rows(
        sample_data / "sf0.01", "documents", "doc_id", "text", "lang"
    )
    held_out_labels = {
        doc_id: language
        for doc_id, _, language in rows
        if crc32(str(doc_id).encode()) % 4 == 2
    }
    predictions = document_languages(spark, str(sample_data / "sf0.01")).collect()
    assert {row.doc_id for row in predictions if row.held_out} == held_out_labels.keys()
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )

    mislabelled_rows = [
        (doc_id, text, "zz" if doc_id in held_out_labels else language)
        for doc_id, text, language in rows
    ]
    documents(spark, mislabelled_rows, LABELLED_DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(document_languages(spark, str(tmp_path)).collect()) == sorted(
        predictions
    )
