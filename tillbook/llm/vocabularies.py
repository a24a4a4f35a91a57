"""Load pretrained tokenizers as separate pre-tokenization and piece-counting steps."""

import os
import re
import unicodedata
from collections.abc import Callable
from functools import cache
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_FILE = "byte_bpe_50k.json"

# The characters with Unicode's White_Space property.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

Splitter = Callable[[str], list[str]]


class Vocabulary(NamedTuple):
    """``split`` pre-tokenizes a text; ``pieces`` counts one pre-token's subword pieces. No piece spans pre-tokens."""

    split: Splitter
    pieces: Callable[[str], int]


def _get_stable_unicode_category(code: int) -> str:
    """Return a code point's major Unicode category, or "?" if it is not stable across Unicode versions."""
    old = unicodedata.ucd_3_2_0.category(chr(code))
    new = unicodedata.category(chr(code))
    return new[0] if old[0] == new[0] and old != "Cn" else "?"


@cache
def _compile_byte_level_patterns() -> tuple[re.Pattern, re.Pattern]:
    """Compile the byte-level split pattern for ``re``, and a pattern matching the characters it doesn't support."""
    ranges: dict[str, str] = {}
    for category, group in groupby(range(0x10000), _get_stable_unicode_category):
        code_points = list(group)
        ranges[category] = (
            ranges.get(category, "")
            + rf"\u{code_points[0]:04x}-\u{code_points[-1]:04x}"
        )
    letter, number = ranges["L"], ranges["N"]
    split_pattern = (
        rf" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{_WHITESPACE_CHARS}{letter}{number}]+"
        rf"|[{_WHITESPACE_CHARS}]+(?![^{_WHITESPACE_CHARS}])|[{_WHITESPACE_CHARS}]+"
    )
    return re.compile(split_pattern), re.compile(
        rf"[{ranges['?']}\U00010000-\U0010ffff]"
    )


def _build_byte_level_vocabulary(tokenizer: Tokenizer) -> Vocabulary:
    """Pre-tokenize with ``re``, which is several times faster, falling back to the library for newer characters."""
    split_pattern, unsupported_pattern = _compile_byte_level_patterns()
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    byte_encoder = ByteLevel(add_prefix_space=False, use_regex=False)

    def split(text: str) -> list[str]:
        if text.isascii() or not unsupported_pattern.search(text):
            return split_pattern.findall(text)
        return [
            text[start:end] for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)
        ]

    return Vocabulary(
        split,
        lambda pre_token: len(
            model.tokenize(byte_encoder.pre_tokenize_str(pre_token)[0][0])
        ),
    )


def _build_generic_vocabulary(tokenizer: Tokenizer) -> Vocabulary:
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model

    def split(text: str) -> list[str]:
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer is not None
            else [text]
        )

    return Vocabulary(split, lambda pre_token: len(model.tokenize(pre_token)))


def _from_json(path: Path) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. A special token in the text counts as one token, matching the library default."""
    tokenizer = Tokenizer.from_file(str(path))
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    base_split, count_pieces = (
        _build_byte_level_vocabulary
        if is_plain_byte_level and tokenizer.normalizer is None
        else _build_generic_vocabulary
    )(tokenizer)

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(token.lstrip or token.rstrip or token.single_word for token in added_tokens):
        raise ValueError(
            f"{path.name} has added tokens that depend on their neighbours"
        )
    special_tokens = {token.content for token in added_tokens}
    special_token_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))})"
    )

    def split(text: str) -> list[str]:
        if not any(token in text for token in special_tokens):
            return base_split(text)
        parts = special_token_pattern.split(text)
        return [
            pre_token
            for part in parts
            for pre_token in ([part] if part in special_tokens else base_split(part))
        ]

    return Vocabulary(
        split,
        lambda pre_token: 1 if pre_token in special_tokens else count_pieces(pre_token),
    )


def _from_sentencepiece(path: Path) -> Vocabulary:
    """Load a SentencePiece model.

    The model must add a prefix space, leave the text otherwise unchanged, and have spaces only at the start of a piece.
    """
    model = SentencePieceProcessor(model_file=str(path))
    spans_words = any(
        "▁" in model.id_to_piece(piece_id).lstrip("▁") for piece_id in range(len(model))
    )
    if spans_words or model.normalize(" a\t ") != "▁▁a\t▁":
        raise ValueError(f"the pieces of {path.name} can't be counted word by word")
    word_pattern = re.compile(" +[^ ]*")
    return Vocabulary(
        lambda text: word_pattern.findall(" " + text.replace("▁", " ")) if text else [],
        lambda pre_token: len(model.encode(pre_token[1:])) or 1,
    )


def load_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Load a ``tokenizers`` file (.json) or SentencePiece model (.model), by default ``DEFAULT_FILE`` in ``TOKENIZER_DIR``.

    The file is read on the driver and shipped with the tasks, so executors don't need access to it.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    readers = {".json": _from_json, ".model": _from_sentencepiece}
    if file.suffix not in readers:
        raise ValueError(f"a tokenizer file must end in {' or '.join(readers)}: {file}")
    return readers[file.suffix](file)
