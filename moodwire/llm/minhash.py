"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010). Shingles are 64-bit hashes of their words."""

import hashlib
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.llm.scanning import scan_texts
from moodwire.llm.textblocks import (
    NON_SPACE,
    TextBlock,
    lengths_to_offsets,
    combine,
    mix,
)

_MIN_SIGNATURE_SIZE = 256


@dataclass(frozen=True)
class MinHasher:
    """Computes at least `bands * band_rows` MinHash values from a text's shingles and packs the low `bits` of each."""

    shingle_words: int
    bands: int
    band_rows: int
    bits: int

    @property
    def minima(self) -> int:
        """The number of MinHash values per signature, rounded up to fill whole 64-bit words."""
        return 64 * math.ceil(
            max(self.bands * self.band_rows, _MIN_SIGNATURE_SIZE) / 64
        )

    def shingles(self, text: Column) -> Column:
        """Return distinct shingles after ASCII lowercasing. A text with 1 to `shingle_words` words has one shingle."""
        return scan_texts(text, self._shingle_lists, "shingles array<long>")["shingles"]

    def sketch(self, text: Column) -> Column:
        """Return the `size`, 128-bit `digest`, packed `signature` and LSH band `buckets` of a text's shingle set."""
        return scan_texts(
            text,
            self._sketch,
            "size long, digest binary, signature array<long>, buckets array<long>",
        )

    def estimate(self, a: Column, b: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for random collisions in the low bits."""
        n_mismatches = F.lit(0)
        for offset in range(0, self.minima // 64 * self.bits, self.bits):
            plane_diffs = (
                a[plane].bitwiseXOR(b[plane])
                for plane in range(offset, offset + self.bits)
            )
            n_mismatches += F.bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), plane_diffs)
            )
        return (1 - n_mismatches / self.minima - self._chance) / (1 - self._chance)

    def deviation(self, similarity: float) -> float:
        """Return the standard deviation of `estimate` for sets with the given Jaccard similarity."""
        match_prob = self._chance + (1 - self._chance) * similarity
        return math.sqrt(match_prob * (1 - match_prob) / self.minima) / (
            1 - self._chance
        )

    @property
    def _chance(self) -> float:
        return 0.5**self.bits

    def _shingle_sets(self, block: TextBlock) -> list[np.ndarray]:
        words = block.lowered().words(NON_SPACE)
        hashes, counts = words.hashes(), words.counts()
        starts, shingles = words.windows(hashes, self.shingle_words)
        shingle_sets = [
            _sorted_unique(part)
            for part in np.split(shingles, np.searchsorted(starts, words.bounds[1:-1]))
        ]
        for length in np.unique(counts[(counts > 0) & (counts < self.shingle_words)]):
            starts, short_shingles = words.windows(hashes, length)
            for text_idx in np.flatnonzero(counts == length):
                shingle_sets[text_idx] = short_shingles[
                    np.searchsorted(starts, words.bounds[text_idx : text_idx + 1])
                ]
        return shingle_sets

    def _shingle_lists(self, block: TextBlock) -> dict:
        return {
            "shingles": [
                shingles.view(np.int64) for shingles in self._shingle_sets(block)
            ]
        }

    def _sketch(self, block: TextBlock) -> dict:
        shingle_sets = self._shingle_sets(block)
        minhashes = self._minima_of(shingle_sets)
        # Each packed word holds one bit plane of 64 MinHash values.
        planes = (
            minhashes.reshape(len(shingle_sets), -1, 1, 64)
            >> np.arange(self.bits, dtype=np.uint64)[:, None]
        )
        rows = minhashes[:, : self.bands * self.band_rows].reshape(
            len(shingle_sets), self.band_rows, self.bands
        )
        return {
            "size": [len(shingles) for shingles in shingle_sets],
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            "signature": _to_int64_rows(
                np.packbits(
                    (planes & 1).astype(np.uint8).reshape(len(shingle_sets), -1), axis=1
                )
            ),
            "buckets": _to_int64_rows(reduce(combine, rows.swapaxes(0, 1))),
        }

    def _minima_of(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = np.concatenate(shingle_sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        seeds = mix(np.arange(1, self.minima + 1, dtype=np.uint64))
        minhashes = np.zeros((len(shingle_sets), self.minima), np.uint64)
        permutation_minima = [
            np.minimum.reduceat(values * factor, starts)
            for factor in seeds.astype(np.uint32) | 1
        ]
        minhashes[sizes > 0] = np.transpose(permutation_minima)
        # A product's low bits depend only on its factors' low bits, so rehash before truncating to b bits.
        return combine(minhashes, seeds)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _to_int64_rows(rows: np.ndarray) -> list[np.ndarray]:
    return list(np.ascontiguousarray(rows).view(np.int64))
