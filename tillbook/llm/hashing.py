"""64-bit hashes of words and of word or character n-grams, deterministic across machines."""

from collections.abc import Sequence

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WIDTH_BITS = np.uint64(32)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to each value."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> _HALF_WIDTH_BITS
    return mixed


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of ``width`` consecutive values. The result is empty if there are fewer than ``width`` values."""
    num_ngrams = max(len(values) - width + 1, 0)
    hashes = mix_bits(values[:num_ngrams])
    for offset in range(1, width):
        hashes = mix_bits(hashes + values[offset : offset + num_ngrams])
    return hashes


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]
