"""Score text quality with two heuristic rules and a calibrated classifier.

The classifier is a logistic regression over hashed word 1- and 2-grams and character 1- to 3-grams.
It is fitted once per fold of a labelled sample and calibrated on the out-of-fold margins, so its
output is a probability and the same thresholds apply across corpora.
"""

from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import annotate_text
from tillbook.llm.frames import pack_rows, unpack_rows
from tillbook.llm.hashing import ngram_hashes, tally, word_hashes
from tillbook.llm.linear import (
    SparseFeatures,
    code_points,
    fit_linear,
    logistic,
    ngram_features,
    platt_scaling,
    sigmoid,
)
from tillbook.llm.samples import stratified_sample
from tillbook.operators.joins import skew_join

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

KEEP_THRESHOLD = 0.5
HIGH_QUALITY_THRESHOLD = 0.9

MAX_TRAINING_ROWS = 3_000
MAX_TRAINING_BYTES = 16 * 2**20

_HASH_BITS = 17
_NUM_FEATURES = 2 * 2**_HASH_BITS
_REPEATED_WORD_HASH = 1
_CV_FOLDS = 3
_LOSS_WEIGHT = 30.0

_OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double, grade string"
)


def _extract_features(text: str, hashes: np.ndarray) -> SparseFeatures:
    """Extract hashed word and character n-gram features.

    Consecutive repeats of a word map to a sentinel hash, so repetition yields the same features for any word.
    """
    masked_hashes = hashes.copy()
    masked_hashes[1:][hashes[1:] == hashes[:-1]] = _REPEATED_WORD_HASH
    word_features = ngram_features(masked_hashes, 2, _HASH_BITS)
    char_features = ngram_features(code_points(text), 3, _HASH_BITS)
    indices = np.concatenate(
        [word_features.indices, char_features.indices + 2**_HASH_BITS]
    )
    return SparseFeatures(
        indices, np.concatenate([word_features.values, char_features.values])
    )


def _count_repeated_words(hashes: np.ndarray) -> int:
    """Count the words covered by n-grams of length ``REPEAT_WINDOW`` that occur more than once."""
    ngrams = ngram_hashes(hashes, REPEAT_WINDOW)
    distinct, counts = tally(ngrams)
    if len(distinct) == len(ngrams):
        return 0
    starts = (counts[distinct.searchsorted(ngrams)] > 1).nonzero()[0]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


@dataclass(frozen=True)
class QualityModel:
    """Calibrated linear classifier whose margin is the log odds that a text is of good quality."""

    weights: np.ndarray

    def examine(self, text: bytes) -> tuple:
        """Compute the ``score_quality`` output values for one text."""
        words = text.split()
        decoded_text = text.decode(errors="replace")
        hashes = word_hashes(words)
        num_whitespace = len(text) - sum(map(len, words))
        lines = [line for line in text.split(b"\n") if line.strip()]
        num_repeated = _count_repeated_words(hashes)
        fails_rules = len(
            words
        ) < MIN_WORDS or 100 * num_repeated > MAX_REPEAT_PERCENT * len(words)
        probability = sigmoid(
            float(_extract_features(decoded_text, hashes).margins(self.weights))
        )
        passes_filter = not fails_rules and probability >= KEEP_THRESHOLD
        grade = (
            "low"
            if not passes_filter
            else "high" if probability >= HIGH_QUALITY_THRESHOLD else "medium"
        )
        num_symbols = len(text) - len(text.translate(None, SYMBOLS))
        counts = (
            len(words),
            len(decoded_text) - num_whitespace,
            num_symbols,
            len(lines) - len(set(lines)),
            num_repeated,
        )
        return *counts, fails_rules, passes_filter, probability, grade


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Train the classifier on a sample of labelled documents, capped at ``max_rows`` and ``max_bytes``.

    ``labels`` has doc_id and quality, 1 for good and 0 for bad. Other values and unknown ids are ignored.
    If either class has no examples, the model predicts 0.5 for every text and only the heuristic rules apply.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    matched_labels = skew_join(
        valid_labels, docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    strata = stratified_sample(matched_labels, max_rows, max_bytes, docs)
    if len(strata) < 2:
        return QualityModel(np.zeros(_NUM_FEATURES + 1, np.float32))
    positives, negatives = (
        [
            _extract_features(text.decode(errors="replace"), word_hashes(text.split()))
            for text in strata[label].texts
        ]
        for label in (1, 0)
    )

    models = []
    positive_margins = []
    negative_margins = []
    for fold in range(_CV_FOLDS):
        train_sets = (
            [row for index, row in enumerate(rows) if index % _CV_FOLDS != fold]
            for rows in (positives, negatives)
        )
        models.append(fit_linear(*train_sets, _NUM_FEATURES, logistic, _LOSS_WEIGHT))
        positive_margins += [
            row.margins(models[-1]) for row in positives[fold::_CV_FOLDS]
        ]
        negative_margins += [
            row.margins(models[-1]) for row in negatives[fold::_CV_FOLDS]
        ]

    slope, intercept = platt_scaling(positive_margins, negative_margins)
    weights = slope * np.mean(models, axis=0)
    # Stratified sampling balances the classes, so adjust the intercept to restore the true class prior.
    weights[-1] += (
        intercept
        + log(strata[1].population / len(positives))
        - log(strata[0].population / len(negatives))
    )
    return QualityModel(weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality metrics and a filter decision for each row's full ``text``, without a shuffle.

    Words are split on ASCII whitespace. The metrics are n_words, word_chars, n_symbols, n_dup_lines (non-blank
    lines that duplicate an earlier line) and n_repeat_words (words covered by 8-grams that occur more than once).
    ``base_failed`` flags texts with fewer than 20 words or over 30% repeated words. For other texts, ``kept`` is
    true if ``probability`` is at least 0.5. ``grade`` is high for kept rows at 0.9 or above, medium for other kept
    rows, and low otherwise. Null text is treated as empty and fails. Rows are scored independently, so duplicates
    get identical results and empty input gives empty output. Other columns are preserved unless their names
    collide with an output column.
    """
    return annotate_text(docs, model.examine, _OUTPUT_SCHEMA)


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as ``kept``, unchanged."""
    return unpack_rows(
        score_quality(pack_rows(docs, text=F.col("text")), model).filter("kept")
    )
