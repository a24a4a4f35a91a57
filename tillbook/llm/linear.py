"""Linear classifiers over hashed n-grams, fitted by dual coordinate descent (Hsieh et al., 2008; Yu et al., 2011)."""

from collections.abc import Callable, Sequence
from math import tanh
from typing import NamedTuple

import numpy as np

from tillbook.llm.hashing import mix_bits, tally

EPOCHS = 6

# Hash long texts in blocks to keep memory usage bounded.
_BLOCK_SYMBOLS = 2**16


class SparseFeatures(NamedTuple):
    """A sparse feature vector with unique indices."""

    indices: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the margin of one model, or of one model per column of ``weights``. The last weight is the bias."""
        return self.values @ weights.take(self.indices, axis=0) + weights[-1]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_block_ngrams(
    symbols: np.ndarray, start: int, max_n: int, bits: int
) -> np.ndarray:
    """Hash the n-grams that begin in the block of symbols at ``start``."""
    block = symbols[start : start + _BLOCK_SYMBOLS + max_n - 1].astype(np.uint64)
    ngrams = [mix_bits(block)]
    for offset in range(1, max_n):
        ngrams.append(mix_bits(ngrams[-1][:-1] + block[offset:]))
    return (
        np.concatenate([hashes[:_BLOCK_SYMBOLS] for hashes in ngrams])
        >> np.uint64(64 - bits)
    ).astype(np.int32)


def ngram_features(symbols: np.ndarray, max_n: int, bits: int) -> SparseFeatures:
    """Hash all n-grams up to length ``max_n`` into ``2**bits`` features.

    Values are square roots of relative frequencies, so the vector has unit L2 norm.
    """
    if len(symbols) <= _BLOCK_SYMBOLS:
        indices, counts = tally(_hash_block_ngrams(symbols, 0, max_n, bits))
    else:
        blocks = (
            _hash_block_ngrams(symbols, start, max_n, bits)
            for start in range(0, len(symbols), _BLOCK_SYMBOLS)
        )
        histogram = sum(np.bincount(hashes, minlength=2**bits) for hashes in blocks)
        indices = histogram.nonzero()[0]
        counts = histogram[histogram > 0]
    return SparseFeatures(
        indices, np.sqrt(counts.astype(np.float32) / max(int(counts.sum()), 1))
    )


def sigmoid(value: float) -> float:
    return 0.5 + 0.5 * tanh(value / 2)


def squared_hinge(others: float, norm: float, cost: float) -> float:
    """Return a sample's optimal SVM dual coefficient, given the margin contributed by the other samples."""
    return max(1 - others, 0) / (norm + 0.5 / cost)


def logistic(others: float, norm: float, cost: float) -> float:
    """Return a sample's optimal logistic regression dual coefficient, by bisection on its updated margin."""
    low = others
    high = others + norm * cost * sigmoid(-others)
    while high - low > 1e-3:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if middle < others + norm * cost * sigmoid(-middle)
            else (low, middle)
        )
    return cost * sigmoid(-high)


def fit_linear(
    positives: Sequence[SparseFeatures],
    negatives: Sequence[SparseFeatures],
    num_features: int,
    loss: Callable[[float, float, float], float],
    cost: float,
) -> np.ndarray:
    """Fit the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total loss."""
    samples = [(features, 1.0) for features in positives] + [
        (features, -1.0) for features in negatives
    ]
    squared_norms = [
        float(features.values @ features.values) + 1 for features, _ in samples
    ]
    weights = np.zeros(num_features + 1, np.float32)
    duals = [0.0] * len(samples)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(samples)).tolist():
            (features, label), norm = samples[i], squared_norms[i]
            delta = (
                loss(
                    label * float(features.margins(weights)) - norm * duals[i],
                    norm,
                    cost,
                )
                - duals[i]
            )
            if delta:
                duals[i] += delta
                np.add.at(weights, features.indices, label * delta * features.values)
                weights[-1] += label * delta
    return weights


def platt_scaling(
    positives: Sequence[float], negatives: Sequence[float]
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log odds (Platt, 1999).

    If the margins are negatively correlated with the labels, return a slope of 0 and the prior log odds.
    """
    class_counts = len(positives), len(negatives)
    targets = np.repeat(
        [(class_counts[0] + 1) / (class_counts[0] + 2), 1 / (class_counts[1] + 2)],
        class_counts,
    )
    inputs = np.column_stack(
        [np.array([*positives, *negatives], float), np.ones(sum(class_counts))]
    )
    coef = np.zeros(2)
    for _ in range(50):
        predicted = 0.5 + 0.5 * np.tanh(inputs @ coef / 2)
        hessian = inputs.T @ (
            inputs * (predicted * (1 - predicted))[:, None]
        ) + 1e-6 * np.eye(2)
        coef -= 0.5 * np.linalg.solve(hessian, inputs.T @ (predicted - targets))
    return (
        (float(coef[0]), float(coef[1]))
        if coef[0] > 0
        else (0.0, float(np.log(class_counts[0] / class_counts[1])))
    )
