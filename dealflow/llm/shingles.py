"""Text shingling and min-max hash signatures.

Based on Ji et al., "Min-max hash for Jaccard similarity" (ICDM 2013). Under a random permutation, the probability
that two sets share a minimum equals their Jaccard similarity, and the same holds for the maximum. Keeping both gives
two signature values per pass over a set, and also lowers the variance because the two are negatively correlated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dealflow.llm.batches import (
    dictionary_encode_words,
    lengths_to_offsets,
    find_run_boundaries,
    iter_text_slices,
)

_SLICE_BYTES = 4 * 2**20
_SHINGLES_PER_BATCH = 1024
# 2**64 divided by the golden ratio: an odd number with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s**rows) ** bands``. With the defaults, this
    false negative rate is 2 in 100,000 at exactly 75%, and 1 in 10 million at 80%.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words, bands and rows at least 1"
            )
        if self.bands % 2:
            raise ValueError(
                "bands must be even: half are made of minima and half of maxima"
            )


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit word shingle hashes of each non-null text.

    A text with fewer than ``shingle_size`` words forms a single shingle, or none if it has no words.
    """
    for text_slice in iter_text_slices(texts, _SLICE_BYTES):
        hashes, codes, lengths = dictionary_encode_words(texts[text_slice])
        # Zero-pad each text so that shingles don't cross text boundaries.
        offsets = lengths_to_offsets(lengths + shingle_size)
        padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
        padded[
            np.arange(len(codes))
            + np.repeat(shingle_size * np.arange(len(lengths)), lengths)
        ] = hashes[codes]
        shingles = np.zeros(offsets[-1], np.uint64)
        for shift in range(shingle_size):
            shingles = (
                shingles + padded[shift : shift + len(shingles)]
            ) * _HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)

        counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
        for start, count in zip(offsets[:-1].tolist(), counts.tolist(), strict=True):
            sorted_shingles = np.sort(shingles[start : start + count])
            yield sorted_shingles[find_run_boundaries(sorted_shingles)[:-1]]


class MinMaxHasher:
    """Computes min-max signatures. Shingles are already hashed, so an odd multiplier suffices as a permutation."""

    def __init__(self, config: SimilarityConfig) -> None:
        shape = (config.bands, config.rows)
        rng = np.random.default_rng(config.seed)
        self._permutations = (
            rng.integers(2**32, size=(shape[0] * shape[1] // 2, 1), dtype=np.uint32) | 1
        )
        self._band_factors = rng.integers(2**64, size=shape, dtype=np.uint64) | 1

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minima of a non-empty set under all permutations, followed by the maxima."""
        hashes = shingles.astype(np.uint32)
        minima = np.uint32(2**32 - 1)
        maxima = np.uint32(0)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = self._permutations * hashes[start : start + _SHINGLES_PER_BATCH]
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per LSH band, or none for an empty set. No band holds both a permutation's min and max."""
        if not len(shingles):
            return np.empty(0, np.int64)
        bands = self.signature(shingles).reshape(self._band_factors.shape)
        return (bands * self._band_factors).sum(axis=1).view(np.int64)
