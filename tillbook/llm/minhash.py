"""Word shingling and one-permutation MinHash with optimal densification (Shrivastava, 2017)."""

import numpy as np
import xxhash

from tillbook.llm.hashing import ngram_hashes, mix_bits, tally, word_hashes

MAX_BINS = 256
# Maximum probability that two sets at the similarity threshold share no LSH band.
# The rate drops sharply for more similar sets.
MAX_FALSE_NEGATIVE_RATE = 1e-5


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the text's ``width``-word shingles. A shorter text is one shingle."""
    words = word_hashes(text.lower().split())
    return (
        tally(ngram_hashes(words, min(width, len(words))))[0] if len(words) else words
    )


def choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return (bands, bins per band) for the longest bands that meet ``MAX_FALSE_NEGATIVE_RATE`` at ``threshold``."""
    valid_sizes = [
        n
        for n in range(1, 33)
        if (1 - threshold**n) ** (MAX_BINS // n) <= MAX_FALSE_NEGATIVE_RATE
    ]
    bins_per_band = max(valid_sizes, default=1)
    return MAX_BINS // bins_per_band, bins_per_band


class OnePermutationHasher:
    """Splits the range of a single hash function into bins and keeps a set's minimum hash in each."""

    def __init__(self, num_bands: int, bins_per_band: int):
        num_bins = num_bands * bins_per_band
        self._bands = num_bands
        self._bin_starts = np.arange(num_bins, dtype=np.uint64) * np.uint64(
            2**64 // num_bins
        )
        self._salts = word_hashes([b"bin %d" % i for i in range(num_bins)])
        # Each bin has its own random probe order: _turn[j, i] is the step at which bin i probes bin j.
        probe_hashes = mix_bits(mix_bits(self._salts)[:, None] ^ self._salts)
        self._turn = probe_hashes.argsort(axis=0).argsort(axis=0).astype(np.uint16)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a sorted, non-empty set. Empty bins copy the first filled bin they probe."""
        min_indices = shingles.searchsorted(self._bin_starts)
        is_filled = min_indices < np.append(min_indices[1:], len(shingles))
        filled_bins = is_filled.nonzero()[0]
        empty_bins = (~is_filled).nonzero()[0]
        min_indices[empty_bins] = min_indices[
            filled_bins[self._turn[filled_bins][:, empty_bins].argmin(axis=0)]
        ]
        return shingles[min_indices]

    def sketch(
        self, shingles: np.ndarray
    ) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the set's size, 128-bit digest and one LSH bucket per band, or ``(0, None, None)`` if it is empty."""
        if not len(shingles):
            return 0, None, None
        buckets = (
            mix_bits(self.signature(shingles) ^ self._salts)
            .reshape(self._bands, -1)
            .sum(axis=1)
        )
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            buckets.view(np.int64),
        )
