"""Detect license notices in text using patience alignment against known templates.

Words are case-insensitive runs of ASCII letters and digits, so line breaks, comment markers and
punctuation are ignored. Coverage is the fraction of a template's words that align with a passage.
The passage may contain one extra word for every four template words.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.llm.alignment import patience_align
from tillbook.llm.batches import annotate_text
from tillbook.llm.license_texts import TEMPLATES, LicenseTemplate

MIN_COVERAGE = 0.8

# Score penalty for each extra word in the passage; each aligned word adds 1.
_EXTRA_WORD_PENALTY = 0.5
_NORMALIZATION_TABLE = bytes(
    code if bytes([code]).isalnum() else 32 for code in range(256)
).lower()
_WORD = re.compile(rb"[^ ]+")
_OUTPUT_SCHEMA = "licenses array<struct<license: string, category: string, coverage: double, start: long, end: long>>"


def _normalize_text(text: str) -> bytes:
    """Normalize to one byte per code point: lowercase words, the US spelling of "license", and spaces for the rest."""
    return (
        text.encode("ascii", "replace")
        .translate(_NORMALIZATION_TABLE)
        .replace(b"licenc", b"licens")
    )


class _Match(NamedTuple):
    score: float
    coverage: float
    first: int
    last: int
    template: LicenseTemplate


def _best_scoring_segment(
    pairs: list[tuple[int, int]],
) -> tuple[float, list[tuple[int, int]]]:
    """Return the score and pairs of an alignment's highest-scoring segment, dropping distant spurious matches."""
    best, score, start = (0.0, 0, 0), 0.0, 0
    for i, (position, _) in enumerate(pairs):
        score -= _EXTRA_WORD_PENALTY * (position - pairs[i - 1][0] - 1) if i else 0
        if score < 0:
            score, start = 0.0, i
        score += 1
        best = max(best, (score, start, i + 1))
    return best[0], pairs[best[1] : best[2]]


class _CompiledTemplate:
    """A license template preprocessed for matching."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self.template = template
        parts = enumerate(re.split(r"[\[\]]", template.text))
        tagged_words = [
            (word, i % 2 == 1)
            for i, part in parts
            for word in _normalize_text(part).split()
        ]
        self.words = [word for word, _ in tagged_words]
        self.required = {
            offset
            for offset, (_, is_required) in enumerate(tagged_words)
            if is_required
        }
        self.counts = Counter(self.words)
        self.needed = max(ceil(round(min_coverage * len(self.words), 6)), 1)
        self.most_extra = len(self.words) // 4
        # A match contains every required word, and at least one of any k + 1 words if it may omit k.
        # Prefer long words as seeds because they are rarer.
        offsets_by_length = sorted(
            self.required or range(len(self.words)),
            key=lambda offset: -len(self.words[offset]),
        )
        self.seeds = offsets_by_length[
            : 1 if self.required else len(self.words) - self.needed + 1
        ]

    def could_match(self, word_counts: Counter) -> bool:
        return (
            sum(min(count, word_counts[word]) for word, count in self.counts.items())
            >= self.needed
        )

    def _align(self, words: list[bytes], start: int, stop: int) -> _Match | None:
        passage = words[start:stop]
        if not self.could_match(Counter(passage)):
            return None
        score, pairs = _best_scoring_segment(patience_align(passage, self.words))
        if len(pairs) < self.needed or not self.required <= {
            offset for _, offset in pairs
        }:
            return None
        if pairs[-1][0] + 1 - pairs[0][0] > len(pairs) + self.most_extra:
            return None
        num_missing = len(self.words) - len(pairs)
        coverage = len(pairs) / len(self.words)
        return _Match(
            score - num_missing,
            coverage,
            start + pairs[0][0],
            start + pairs[-1][0],
            self.template,
        )

    def matches(
        self, words: list[bytes], seed_positions: dict[bytes, list[int]]
    ) -> Iterator[_Match]:
        """Align the passage around each seed, since words repeated in the full text can be unique within a passage."""
        num_words = len(self.words)
        for start in sorted(
            {
                position - offset
                for offset in self.seeds
                for position in seed_positions.get(self.words[offset], ())
            }
        ):
            # Also try without padding: a short notice between two copies of itself otherwise has no unique word.
            for padding in (self.most_extra + 2, 0):
                if match := self._align(
                    words, max(start - padding, 0), start + num_words + padding
                ):
                    yield match


class LicenseScanner:
    """Finds passages that match a license template with at least ``min_coverage``."""

    def __init__(
        self,
        templates: Iterable[LicenseTemplate] = TEMPLATES,
        min_coverage: float = MIN_COVERAGE,
    ):
        self._by_seed: dict[bytes, list[_CompiledTemplate]] = {}
        for compiled in (
            _CompiledTemplate(template, min_coverage) for template in templates
        ):
            for seed in {compiled.words[offset] for offset in compiled.seeds}:
                self._by_seed.setdefault(seed, []).append(compiled)
        self._seeds = frozenset(self._by_seed)

    def scan(self, text: str) -> list[tuple[str, str, float, int, int]]:
        """Return non-overlapping matches as (license, category, coverage, start, end), best match first."""
        normalized = _normalize_text(text)
        words = normalized.split()
        seed_positions: dict[bytes, list[int]] = {
            seed: [] for seed in self._seeds.intersection(words)
        }
        if not seed_positions:
            return []
        for position, word in enumerate(words):
            if word in seed_positions:
                seed_positions[word].append(position)
        word_counts = Counter(words)
        candidates = {
            compiled
            for seed in seed_positions
            for compiled in self._by_seed[seed]
            if compiled.could_match(word_counts)
        }
        matches = [
            match
            for compiled in candidates
            for match in compiled.matches(words, seed_positions)
        ]

        covered, selected = bytearray(len(words)), []
        for match in sorted(
            matches,
            key=lambda match: (-match.score, match.first, match.template, match.last),
        ):
            if not any(covered[match.first : match.last + 1]):
                covered[match.first : match.last + 1] = b"\1" * (
                    match.last + 1 - match.first
                )
                selected.append(match)
        spans = [word.span() for word in _WORD.finditer(normalized)] if selected else []
        return [
            (
                *match.template[:2],
                match.coverage,
                spans[match.first][0],
                spans[match.last][1],
            )
            for match in selected
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add a ``licenses`` column to ``docs`` listing the notices found anywhere in ``text``. Requires no shuffle.

    Each match has license, category, coverage, and start and end offsets in code points (end exclusive). Matches are
    ordered by descending score (aligned words minus penalties for missing and extra words), then by position, then
    by identifier. When matches overlap, only the best is kept. Null and empty texts have no matches.

    Rows are scanned independently, so duplicates get the same matches and empty input produces an empty result.
    Other columns are preserved, but an existing ``licenses`` is replaced.
    """
    scanner = LicenseScanner(templates, min_coverage)
    return annotate_text(
        docs,
        lambda text: (scanner.scan(text.decode(errors="replace")),),
        _OUTPUT_SCHEMA,
    )
