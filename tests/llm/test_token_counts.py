import os
from collections import Counter
from functools import cache
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    documents,
    read_sample_rows,
)
from tests.support import row_counts
from tillbook.llm.jobs import document_token_counts
from tillbook.llm.token_counts import count_tokens, build_pre_token_table
from tillbook.llm.vocabularies import DEFAULT_FILE, load_vocabulary

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2028\u3000▁'.-",
    "  ",
    "'s",
    "'LL",
    "'re",
    "word",
    "É",
    "é",
    "42",
    "½",
]
FRAGMENTS += ["商品", "\U0001f600", "\U00031350", "\u1c89"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|endof", "<s>", "\x00"]


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library_count(name: str):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=str(tokenizer_path(name)))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    ("name", "frequent_bytes"),
    [
        (DEFAULT_FILE, 0),
        (DEFAULT_FILE, 20_000),
        ("word_bpe_49k.json", 2**30),
        ("piece_bpe_32k.model", 20_000),
    ],
)
def test_token_counts_match_full_text_encoding(spark, name, frequent_bytes):
    rng = Random(6)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))) for n in range(900)
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        load_vocabulary(tokenizer_path(name)),
        frequent_bytes,
    )
    assert row_counts(counts_df) == Counter(
        (n, len((text or "").encode()), library_count(name)(text)) for n, text in rows
    )


def test_fast_split_matches_library_pre_tokenizer_on_all_bmp_characters():
    pre_tokenizer = Tokenizer.from_file(str(tokenizer_path(DEFAULT_FILE))).pre_tokenizer
    split = load_vocabulary().split
    for character in map(chr, [*range(0xD800), *range(0xE000, 0x10000)]):
        text = "a{0}1{0}.{0} {0}{0}b".format(character)
        assert split(text) == [
            text[start:end] for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)
        ]


def test_pre_token_table_has_one_row_per_distinct_pre_token(spark):
    pre_tokens_df = build_pre_token_table(
        documents(spark, [(1, "the the cat"), (2, " the zyxw")]), load_vocabulary()
    )
    assert row_counts(pre_tokens_df) == Counter(
        [("the", 1, 1), (" the", 2, 1), (" cat", 1, 1), (" zyxw", 1, 3)]
    )


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(documents(spark, []), load_vocabulary()).collect() == []


def test_load_vocabulary_rejects_unsupported_extension():
    with pytest.raises(ValueError, match="must end in"):
        load_vocabulary("ranks.txt")


def test_document_token_counts_on_sample_data(spark, sample_data):
    rows = read_sample_rows(sample_data / "sf0.001", "documents", "doc_id", "text")
    reference_count = library_count(DEFAULT_FILE)
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            reference_count(text),
            reference_count(text) > 1024,
        )
        for doc_id, text in rows
    )
    assert (
        row_counts(document_token_counts(spark, str(sample_data / "sf0.001")))
        == expected
    )
