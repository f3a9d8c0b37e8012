"""Word shingling and b-bit MinHash sketches for near-duplicate detection."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    splitmix64,
    to_struct_array,
)
from leadlens.llm.words import TokenizedTexts

SKETCH_TYPE = "n_shingles bigint, bands array<bigint>, signature array<bigint>"
# Upper bound on the probability that a pair exactly at the threshold shares no LSH band.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# A pair is pruned only if its estimated similarity is this many standard deviations below the threshold.
MARGIN_STDDEVS = 5
SHINGLE_BATCH_SIZE = 256


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct `width`-word shingles as sorted 64-bit hashes.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    words = TokenizedTexts.split(texts)
    word_hashes = words.hashes()
    words_remaining = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(word_hashes)
    )
    shingle_hashes = word_hashes
    for offset in range(1, width):
        shingle_hashes = np.where(
            offset < words_remaining,
            splitmix64(shingle_hashes) + np.roll(word_hashes, -offset),
            shingle_hashes,
        )
    shingle_hashes = splitmix64(shingle_hashes)
    for start, end in pairwise(words.bounds.tolist()):
        shingles = np.sort(
            shingle_hashes[start : max(end - width + 1, min(start + 1, end))]
        )
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and b-bit MinHash sketching.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `threshold`. A sketch uses the minima of `hashes` hash functions. The full values form the LSH
    band keys, and the lowest `bits` bits of each are packed into the signature, one bit plane at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    bits: int = 2

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        if self.hashes < 64 or self.hashes % 64 or not 1 <= self.bits <= 8:
            raise ValueError("hashes must be a multiple of 64, and bits from 1 to 8")

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that `MAX_FALSE_NEGATIVE_RATE` allows, to minimise false positives."""
        band_sizes = range(1, self.hashes + 1)
        return max(
            (
                n
                for n in band_sizes
                if (1 - self.threshold**n) ** (self.hashes // n)
                <= MAX_FALSE_NEGATIVE_RATE
            ),
            default=1,
        )

    @property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity at which a pair is worth verifying."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        return self.threshold - MARGIN_STDDEVS * math.sqrt(
            match_prob * (1 - match_prob) / self.hashes
        ) / (1 - collision_prob)

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute a `SKETCH_TYPE` struct per text. A text without words has no bands, so it is never a candidate."""
        multipliers = splitmix64(
            np.arange(1, self.hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)
        min_hashes = np.full(
            (len(texts), self.hashes), np.iinfo(np.uint64).max, np.uint64
        )
        shingle_counts = np.zeros(len(texts), np.int64)
        for row, shingles in enumerate(shingle_sets(texts, self.shingle_words)):
            shingle_counts[row] = len(shingles)
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                hashed = (
                    shingles[start : start + SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(min_hashes[row], hashed.min(axis=0), out=min_hashes[row])
        # Multiply-shift hashing: only the upper bits of a product depend on the whole shingle.
        min_hashes >>= 24

        rows_per_band = self.band_rows
        n_bands = self.hashes // rows_per_band
        band_keys = multipliers[:n_bands]
        for row in range(rows_per_band):
            band_keys = splitmix64(
                band_keys + min_hashes[:, row : n_bands * rows_per_band : rows_per_band]
            )
        bands = to_list_array(
            lengths_to_offsets((shingle_counts > 0) * n_bands),
            band_keys[shingle_counts > 0].ravel().view(np.int64),
        )

        bit_planes = [
            np.packbits((min_hashes >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        packed = np.hstack(bit_planes).view(np.int64)
        signature = to_list_array(
            np.arange(len(texts) + 1) * packed.shape[1], packed.ravel()
        )
        return to_struct_array(
            n_shingles=shingle_counts, bands=bands, signature=signature
        )

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity from two signatures, correcting for random collisions in the low bits."""
        words_per_plane = self.hashes // 64

        def count_mismatches(word_index: int) -> Column:
            indices = range(word_index, self.bits * words_per_plane, words_per_plane)
            return F.bit_count(
                reduce(
                    lambda a, b: a.bitwiseOR(b),
                    [left[i].bitwiseXOR(right[i]) for i in indices],
                )
            )

        return 1 - sum(map(count_mismatches, range(words_per_plane))) / (
            self.hashes * (1 - 2.0**-self.bits)
        )

    def promising(self, signatures: pa.ListArray) -> np.ndarray:
        """Return a square mask of the pairs in a small set of signatures whose `estimate` reaches `lowest_estimate`."""
        bit_planes = (
            signatures.flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(signatures), self.bits, -1)
        )
        mismatches = sum(
            np.bitwise_count(
                np.bitwise_or.reduce(word[:, :, None] ^ word[:, None, :])
            ).astype(np.int32)
            for word in bit_planes.T
        )
        return (
            1 - mismatches / (self.hashes * (1 - 2.0**-self.bits))
            >= self.lowest_estimate
        )

    def similar(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of sets meets the threshold, given its intersection size and sum of set sizes."""
        threshold = Fraction(self.threshold).limit_denominator()
        return (intersection_sizes > 0) & (
            intersection_sizes * threshold.denominator
            >= threshold.numerator * (size_sums - intersection_sizes)
        )

    def sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the output of `shingle_sets` as a list array with one entry per text."""
        shingles_per_text = list(shingle_sets(texts, self.shingle_words))
        return to_list_array(
            lengths_to_offsets([len(shingles) for shingles in shingles_per_text]),
            np.concatenate(shingles_per_text).view(np.int64),
        )

    def is_distinctive(self, n_unshared: Column, size: Column) -> Column:
        """Return whether a set has so many unshared shingles that it cannot be `similar` to another distinctive set.

        For threshold `t`, similar sets share at least `t / (1 + t)` of the sum of their sizes, whereas a
        distinctive set shares less than twice that fraction of its own size.
        """
        threshold = Fraction(self.threshold).limit_denominator()
        return (size - n_unshared) * (
            threshold.denominator + threshold.numerator
        ) < size * 2 * threshold.numerator

    def confirmed(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each pair of texts is `similar`, using their full shingle sets."""
        pairs = zip(
            shingle_sets(left, self.shingle_words),
            shingle_sets(right, self.shingle_words),
        )
        intersection_sizes, size_sums = np.array(
            [
                (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
                for a, b in pairs
            ]
        ).T
        return pa.array(self.similar(intersection_sizes, size_sums))
