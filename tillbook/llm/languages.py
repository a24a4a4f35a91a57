"""Two-stage language identification: predict the family, then the language within it.

One-vs-rest linear support vector machines (SVMs) select the family. Within that family, each pair
of languages has a one-vs-one SVM trained on only those two, so it learns the features that
distinguish closely related languages. The language with the most pairwise votes is predicted.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import annotate_text
from tillbook.llm.linear import (
    SparseFeatures,
    code_points,
    fit_linear,
    ngram_features,
    sigmoid,
    squared_hinge,
)
from tillbook.llm.samples import stratified_sample

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language forms its own family with its variants, such as zh-Hant.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}

MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_BYTES = 16 * 2**20

_HASH_BITS = 16
_MAX_NGRAM_LENGTH = 4
_LOSS_WEIGHT = 4.0
# With this slope, a text exactly on an SVM's margin gets a confidence of 0.95.
_CONFIDENCE_SLOPE = 3.0
_SNIPPET_WORDS = 6
_NON_LETTERS = re.compile(
    r"[\x00-\x26\x28-\x40\x5B-\x60\x7B-\x7F]{2,}|[\x00-\x1F\x21-\x26\x28-\x40\x5B-\x60\x7B-\x7F]"
)


def _extract_features(text: str) -> SparseFeatures:
    """Extract lowercase character n-grams, treating ASCII digits and punctuation (except apostrophes) as spaces."""
    return ngram_features(
        code_points(_NON_LETTERS.sub(" ", f" {text.lower()} ")),
        _MAX_NGRAM_LENGTH,
        _HASH_BITS,
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _build_training_examples(texts: Iterable[bytes]) -> list[SparseFeatures]:
    """Featurize each full text and a snippet from its middle, so the SVMs also learn to classify short texts."""
    examples = []
    for i, text in enumerate(text.decode(errors="replace") for text in texts):
        words = text.split()
        snippet = " ".join(words[len(words) // 2 :][: 1 + i % _SNIPPET_WORDS])
        examples += [
            _extract_features(part) for part in (text, snippet) if _has_letter(part)
        ]
    return examples


def _train_svms(
    training_sets: Iterable[tuple[list[SparseFeatures], list[SparseFeatures]]],
) -> np.ndarray:
    """Train one SVM per (positive, negative) pair of example sets and return one column of weights per SVM."""
    weights = [
        fit_linear(pos, neg, 2**_HASH_BITS, squared_hinge, _LOSS_WEIGHT)
        for pos, neg in training_sets
    ]
    return np.array(weights, np.float32).reshape(-1, 2**_HASH_BITS + 1).T.copy()


@dataclass(frozen=True)
class LanguageFamily:
    """A group of related languages with a one-vs-one SVM for each pair."""

    name: str
    languages: tuple[str, ...]
    pair_weights: np.ndarray

    def vote(self, features: SparseFeatures) -> tuple[str, float]:
        """Return the language with the most votes and a confidence from its minimum margin, which also breaks ties."""
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        margins = {language: [] for language in self.languages}
        for (lang_a, lang_b), margin in zip(
            combinations(self.languages, 2),
            features.margins(self.pair_weights).tolist(),
        ):
            margins[lang_a].append(margin)
            margins[lang_b].append(-margin)
        winner = max(
            margins,
            key=lambda language: (
                sum(margin > 0 for margin in margins[language]),
                min(margins[language]),
            ),
        )
        return winner, sigmoid(_CONFIDENCE_SLOPE * min(margins[winner]))


@dataclass(frozen=True)
class LanguageModel:
    """The language families seen in training, with a one-vs-rest SVM for each."""

    families: tuple[LanguageFamily, ...]
    family_weights: np.ndarray

    def identify(self, text: bytes) -> tuple[str, float, str]:
        """Return the predicted language, confidence score and family for a text."""
        decoded = text.decode(errors="replace")
        if not self.families or not _has_letter(decoded):
            return UNDETERMINED, 0.0, UNDETERMINED
        features = _extract_features(decoded)
        margins = features.margins(self.family_weights).tolist()
        best_margin, *other_margins = sorted(margins, reverse=True)
        family = self.families[margins.index(best_margin)]
        language, language_confidence = family.vote(features)
        family_confidence = (
            sigmoid(_CONFIDENCE_SLOPE * (best_margin - other_margins[0]) / 2)
            if other_margins
            else 1.0
        )
        return language, family_confidence * language_confidence, family.name


def train_language_model(
    docs: DataFrame,
    families: Mapping[str, Iterable[str]] = FAMILIES,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> LanguageModel:
    """Train the SVMs on a sample of ``docs`` (doc_id, text, lang), capped at ``max_rows`` and ``max_bytes``.

    Rows with no language label or no letters are ignored.
    """
    strata = stratified_sample(
        docs.select("doc_id", "text", F.col("lang").alias("label")), max_rows, max_bytes
    )
    examples = {
        language: features
        for language, stratum in strata.items()
        if (features := _build_training_examples(stratum.texts))
    }
    family_by_lang = {
        language: name for name, languages in families.items() for language in languages
    }
    langs_by_family: dict[str, list[str]] = {}
    for language in examples:
        base_code = re.split("[-_]", language)[0].lower()
        langs_by_family.setdefault(
            family_by_lang.get(language) or family_by_lang.get(base_code, base_code), []
        ).append(language)

    def pool_examples(languages: Iterable[str]) -> list[SparseFeatures]:
        return [
            example for language in sorted(languages) for example in examples[language]
        ]

    def train_family(name: str, languages: list[str]) -> LanguageFamily:
        pairs = combinations(map(examples.get, languages), 2)
        return LanguageFamily(name, tuple(languages), _train_svms(pairs))

    one_vs_rest = (
        (pool_examples(languages), pool_examples(examples.keys() - languages))
        for languages in langs_by_family.values()
    )
    return LanguageModel(
        tuple(train_family(*family) for family in langs_by_family.items()),
        _train_svms(one_vs_rest),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and family to ``docs``, predicted from each row's full ``text``. Requires no shuffle.

    The score ranges from 0 to 1 and increases with the margins of both stages. A null text or one with no letters
    gets "und" with score 0, as does every text if the model has no languages. Exact ties go to the first label
    in code point order. Rows are classified independently, so duplicates get the same prediction and empty input
    produces an empty result. Other columns are preserved unless an output column has the same name.
    """
    return annotate_text(
        docs, model.identify, "lang_pred string, score double, family string"
    )
