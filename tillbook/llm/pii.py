"""Finding and masking personal data.

Checked patterns find what its form gives away. A semi-Markov conditional random field then reads
the rest for names, addresses, dates of birth, numbers, devices and secrets. It scores whole candidate spans
by their shape, digits, length and surroundings, and picks boundaries and kinds in one best labelling.

The field is decoded on all of the text that the patterns leave. Its candidates begin and end on a number or a capital.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, islice
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from tillbook.llm.batches import annotate_text
from tillbook.llm.pii_examples import (
    ABBREVIATED_CUES,
    WORD_LISTS,
    generate_synthetic_passages,
)
from tillbook.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tillbook.llm.semi_markov import (
    NUM_FEATURES,
    MAX_SEGMENT_TOKENS,
    Lattice,
    SemiMarkovCrf,
)

LEARNED_KINDS = (
    "person",
    "address",
    "birth_date",
    "id_number",
    "local_phone",
    "account",
    "secret",
    "device",
)
KINDS = PATTERN_KINDS + LEARNED_KINDS
NUM_SYNTHETIC_EXAMPLES = 5_000

_LEFT_CONTEXT_TOKENS = 4
_BLOCK_TOKENS = 2048
_SHAPE_CACHE_SIZE = 2**13
_TOKEN_CACHE_SIZE = 2**16
_MAX_CACHE_KEY_LENGTH = 32
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}\b")
_TOKEN = re.compile(rf"\([0-9]+\)|{_HEX_GROUPS.pattern}|\w+(?:[-./'’]\w+)*|\S|\n")
_DIGIT_OR_LETTER_RUN = re.compile(r"[0-9]+|[^\W0-9_]+")
_KEY_LIKE = re.compile(r"[\w-]{16,}")
# The prefixes by which well-known services mark the access keys that they issue.
_VENDOR_API_KEY = re.compile(
    r"(?:AIza|AKIA|ASIA|gh[oprsu]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-)[\w-]{16,}"
)
_WORD_CATEGORIES = {word: name for name, words in WORD_LISTS.items() for word in words}


class _Token(NamedTuple):
    word: str
    shape: str
    outline: str
    digits: int
    can_bound: bool


_BOUNDARY_TOKEN = _Token("", "", "", 0, False)


class _PicklableCache(dict):
    """A function's results for recent short arguments. Unlike an ``lru_cache``, it can travel with a task."""

    def __init__(self, function: Callable, size: int):
        self._function, self._size = function, size

    def __missing__(self, key: str | tuple) -> tuple:
        if len(self) >= self._size:
            self.clear()
        result = self._function(key)
        return (
            self.setdefault(key, result)
            if len(key) <= _MAX_CACHE_KEY_LENGTH
            else result
        )

    def __reduce__(self) -> tuple:
        return type(self), (self._function, self._size)


def _parse_token(text: str) -> _Token:
    """A token's exact shape, such as 3-2-4 for runs of digits, and its rough outline."""
    if _HEX_GROUPS.fullmatch(text):
        return _Token(
            "9", re.sub("[^:]+", "h", text), "h::h" if "::" in text else "h:h", 0, True
        )
    if text.isalpha():
        shape = _WORD_CATEGORIES.get(text) or (
            "a"
            if not text[0].isupper()
            else "A" * len(text[:2]) if text.isupper() else "Aa"
        )
        return _Token(text.lower(), shape, shape, 0, shape != "a")
    digits = sum(map(str.isdigit, text))
    if not digits:
        shape = text if len(text) == 1 else "Aa" if text[0].isupper() else "a"
        return _Token(text.lower(), shape, shape, 0, shape == "Aa")
    if _VENDOR_API_KEY.fullmatch(text):
        return _Token("9", "issued", "issued", 0, True)
    shape = _DIGIT_OR_LETTER_RUN.sub(
        lambda run: (
            str(len(run[0])) if run[0].isdigit() else "A" if run[0].isupper() else "a"
        ),
        text,
    )
    is_random = "a" in shape and len(shape) >= 6 and _KEY_LIKE.fullmatch(text)
    return (
        _Token("9", "random", "random", 0, True)
        if is_random
        else _Token("9", shape, "9", digits, True)
    )


def _hash_features(*features: str) -> tuple[int, ...]:
    return tuple([crc32(feature.encode()) % NUM_FEATURES for feature in features])


def _shape_features(wordless: tuple) -> tuple[str, tuple[int, ...]]:
    """A candidate's outline and the slots that depend on no word, which very many candidates share."""
    before, after, *forms = wordless
    span = [_Token("", *form) for form in forms]
    shape = " ".join(token.shape for token in span)
    outline = " ".join(part for part, _ in groupby(token.outline for token in span))
    return outline, _hash_features(
        "bias",
        f"tokens {len(span)}",
        f"shape {shape}",
        f"outline {outline}",
        f"digits {sum(token.digits for token in span)} in {outline}",
        f"ends {span[0].shape} {span[-1].shape}",
        f"inner {sorted({token.shape for token in span if not token.can_bound})}",
        f"opens {before} {span[0].outline}",
        f"closes {span[-1].outline} {after}",
    )


_TOKEN_CACHE = _PicklableCache(_parse_token, _TOKEN_CACHE_SIZE)
_SHAPE_CACHE = _PicklableCache(_shape_features, _SHAPE_CACHE_SIZE)


def _preceding_cue_words(before: tuple[_Token, ...], first: _Token) -> tuple[str, str]:
    """The two words that lead up to a candidate. The end of one sentence doesn't introduce the words of the next."""
    earlier = cue = ""
    for token in before:
        if token.word[:1].isalnum():
            earlier, cue = cue, token.word
        elif (
            token.word in (".", "!", "?")
            and cue not in ABBREVIATED_CUES
            and first.word[:1].isalpha()
        ):
            earlier = cue = ""
    return earlier, cue


def _span_features(
    before: tuple[_Token, ...],
    span: tuple[_Token, ...],
    after: _Token = _BOUNDARY_TOKEN,
) -> tuple[int, ...]:
    """The feature slots of one candidate."""
    earlier, cue = _preceding_cue_words(before, span[0])
    previous = before[-1] if before else _BOUNDARY_TOKEN
    outline, of_form = _SHAPE_CACHE[
        previous.outline, after.outline, *[token[1:] for token in span]
    ]
    return of_form + _hash_features(
        f"cue {cue}", f"cue {cue} for {outline}", f"cues {earlier} {cue}"
    )


def _tokenize(text: str, start: int, stop: int) -> tuple[_Token, ...]:
    """The tokens between two places of a text."""
    return tuple(map(_TOKEN_CACHE.__getitem__, _TOKEN.findall(text, start, stop)))


def _build_lattice(
    tokens: tuple[_Token, ...], start: int, stop: int
) -> tuple[int, Lattice | None]:
    """The candidates among some tokens, which begin and end on a number or a capital, and the first one's place.

    Tokens before the first candidate and after the last are outside in every labelling, and are left out.
    """
    bounds = [
        number
        for number, token in enumerate(tokens[start:stop], start)
        if token.can_bound
    ]
    if not bounds:
        return start, None
    spans = [
        (first, last + 1)
        for number, first in enumerate(bounds)
        for last in bounds[number : number + MAX_SEGMENT_TOKENS]
        if last - first < MAX_SEGMENT_TOKENS
    ]
    features = [
        _span_features(
            tokens[max(first - _LEFT_CONTEXT_TOKENS, 0) : first],
            tokens[first:end],
            *tokens[end : end + 1],
        )
        for first, end in spans
    ]
    firsts, ends = np.array(spans).T
    return bounds[0], Lattice(
        bounds[-1] + 1 - bounds[0],
        firsts - bounds[0],
        ends - firsts,
        np.array(features),
    )


def _decode_entities(
    text: str, start: int, stop: int, model: SemiMarkovCrf
) -> Iterator[Span]:
    """Decode a stretch. A long one goes block by block, each with a view well beyond its end, to bound the memory."""
    tokens = _tokenize(text, start, stop)
    places = _TOKEN.finditer(text, start, stop)
    done = placed = 0
    while done < len(tokens):
        offset, lattice = _build_lattice(
            tokens, done, done + _BLOCK_TOKENS + 8 * MAX_SEGMENT_TOKENS
        )
        block_end = done = done + _BLOCK_TOKENS
        for first, length, label in model.decode(lattice) if lattice else ():
            if (first := offset + first) < block_end:
                own = list(islice(places, first - placed, first + length - placed))
                yield LEARNED_KINDS[label - 1], own[0].start(), own[-1].end()
                placed = first + length
                done = max(done, placed)


def train_pii_model(passages: Iterable[tuple[str, Iterable[Span]]]) -> SemiMarkovCrf:
    """Fit the field on short texts with their spans of ``LEARNED_KINDS``.

    A passage is left out if one of its spans is no candidate, since the field could never give it.
    """
    examples = []
    for text, spans in passages:
        tokens, places = _tokenize(text, 0, len(text)), [
            token.span() for token in _TOKEN.finditer(text)
        ]
        offset, lattice = _build_lattice(tokens, 0, len(tokens))
        if lattice is None:
            continue
        candidates = {
            (places[offset + first][0], places[offset + first + length - 1][1]): (
                first,
                length,
            )
            for first, length in zip(lattice.starts.tolist(), lattice.lengths.tolist())
        }
        marked = [
            (candidates.get((start, end)), LEARNED_KINDS.index(kind) + 1)
            for kind, start, end in spans
        ]
        if all(segment for segment, _ in marked):
            examples.append((lattice, [(*segment, label) for segment, label in marked]))
    return SemiMarkovCrf.fit(examples, len(LEARNED_KINDS) + 1)


@cache
def default_pii_model() -> SemiMarkovCrf:
    """The field as trained on ``MADE_UP_EXAMPLES`` generated passages."""
    return train_pii_model(generate_synthetic_passages(NUM_SYNTHETIC_EXAMPLES))


def _iter_span_gaps(
    spans: Iterable[Span], length: int
) -> Iterator[tuple[int, int, str | None]]:
    """The parts of a text outside the spans, each with the kind that follows. Overlapping spans go as the first."""
    done = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= done:
            yield done, start, kind
        done = max(done, end)
    yield done, length, None


def find_pii_spans(text: str, model: SemiMarkovCrf) -> list[Span]:
    """All spans of one text, by start and then in the order of ``KINDS``. No learned one overlaps a pattern's."""
    checked = find_pattern_spans(text)
    learned = [
        span
        for first, end, _ in _iter_span_gaps(checked, len(text))
        for span in _decode_entities(text, first, end, model)
    ]
    return sorted(checked + learned, key=lambda span: (span[1], KINDS.index(span[0])))


def find_pii(docs: DataFrame, model: SemiMarkovCrf | None = None) -> DataFrame:
    """Every row of ``docs`` with the ``spans`` of personal data in its whole ``text``. Nothing is shuffled.

    A span has kind, start and end (code points, end exclusive). The field only adds spans of its own kinds,
    and never changes those of the patterns. Null and empty texts have none. Each row is read alone, so repeated
    rows agree and no rows give no rows. Other columns are carried along, unless they are called ``spans``.
    """
    model = model or default_pii_model()
    columns = "spans array<struct<kind: string, start: long, end: long>>"
    return annotate_text(
        docs,
        lambda text: (find_pii_spans(text.decode(errors="replace"), model),),
        columns,
    )


def redact_pii(docs: DataFrame, model: SemiMarkovCrf | None = None) -> DataFrame:
    """Every row of ``docs`` with each span of its ``text`` replaced by its kind, as in [EMAIL]. Null becomes empty."""
    model = model or default_pii_model()

    def redact(raw: bytes) -> tuple[str]:
        text = raw.decode(errors="replace")
        gaps = _iter_span_gaps(find_pii_spans(text, model), len(text))
        return (
            "".join(
                text[first:end] + (f"[{kind.upper()}]" if kind else "")
                for first, end, kind in gaps
            ),
        )

    return annotate_text(docs, redact, "text string")
