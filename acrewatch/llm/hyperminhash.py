"""Word shingles and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

A sketch partitions a set's hashes into buckets and stores each bucket's minimum in a 16-bit register: six bits
for the leading-zero count and ten for the mantissa (the bits after the leading one). An empty bucket's register is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from acrewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    segment_sums,
)
from acrewatch.llm.words import split_words

MANTISSA_BITS = 10
# The high bits of a hash are its value, read as a fraction in [0, 1). The low bits select its bucket.
_VALUE_BITS = 48


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct word shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    word_hashes = split_words(texts).hashed()
    shingle_counts = np.where(
        word_hashes.lengths > 0,
        np.maximum(word_hashes.lengths - shingle_size + 1, 1),
        0,
    )
    padded = word_hashes.terminated(shingle_size - 1)
    rolling_hashes = np.zeros(max(len(padded.values) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded.values[offset : offset + len(rolling_hashes)]
    shingles = RaggedArray(
        mix64(rolling_hashes[ranges(padded.starts, shingle_counts)]),
        lengths_to_offsets(shingle_counts),
    )
    for doc_shingles in shingles:
        doc_shingles.sort()
    is_run_start = mark_run_starts(shingles.values)
    is_run_start[shingles.starts[shingle_counts > 0]] = True
    return RaggedArray(
        shingles.values[is_run_start],
        lengths_to_offsets(segment_sums(is_run_start, shingles.offsets)),
    )


def set_fingerprints(sets: RaggedArray) -> np.ndarray:
    """Return a 128-bit fingerprint per set, as two 64-bit columns. Equal sets have equal fingerprints."""
    return np.stack(
        [
            segment_sums(sets.values, sets.offsets),
            segment_sums(mix64(sets.values), sets.offsets),
        ],
        axis=1,
    )


@dataclass(frozen=True)
class HyperMinHash:
    """Builds and compares sketches of ``bands * rows`` registers.

    Two sets with Jaccard similarity ``j`` share no LSH band with probability ``(1 - j**rows)**bands``. With the
    defaults, this false negative rate is 5e-6 at 0.75 and 5e-8 at 0.8.
    """

    bands: int = 32
    rows: int = 4

    @property
    def buckets(self) -> int:
        return self.bands * self.rows

    def registers(self, sets: RaggedArray) -> np.ndarray:
        """Compute each set's sketch as one row of registers."""
        bucket_ids = (sets.values.view(np.int64) & 0xFFFF) * self.buckets >> 16
        min_hashes = np.full(len(sets) * self.buckets, 1 << _VALUE_BITS, np.uint64)
        np.minimum.at(
            min_hashes,
            lengths_to_segment_ids(sets.lengths) * self.buckets + bucket_ids,
            sets.values >> 64 - _VALUE_BITS,
        )
        fraction, bit_length = np.frexp(np.maximum(min_hashes, 1).astype(np.float64))
        mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
        # The leading-zero count is offset by 1 so that the empty-bucket sentinel encodes as 0.
        return (
            ((_VALUE_BITS - bit_length + 1) << MANTISSA_BITS | mantissa)
            .astype("<u2")
            .reshape(-1, self.buckets)
        )

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Compute one row of 64-bit LSH band keys per sketch.

        Sketches are densified first: each empty bucket copies the first non-empty bucket in its own fixed
        random probe sequence, so short texts collide as often as long texts of the same similarity.
        """
        all_bucket_ids = np.arange(self.buckets, dtype=np.uint64)
        tagged_registers = all_bucket_ids << 16 | registers
        probe_order = np.argsort(
            mix64((all_bucket_ids[:, None] << 32 | all_bucket_ids) + GOLDEN_RATIO_64),
            axis=0,
        )
        sketch_ids, bucket_ids = np.nonzero(
            (registers == 0) & registers.any(axis=1, keepdims=True)
        )
        for probe in probe_order:
            if not len(sketch_ids):
                break
            is_filled = registers[sketch_ids, probe[bucket_ids]] != 0
            tagged_registers[sketch_ids[is_filled], bucket_ids[is_filled]] = (
                tagged_registers[sketch_ids[is_filled], probe[bucket_ids[is_filled]]]
            )
            sketch_ids = sketch_ids[~is_filled]
            bucket_ids = bucket_ids[~is_filled]
        keys = mix64(np.arange(self.bands, dtype=np.uint64) + GOLDEN_RATIO_64)
        for row in range(self.rows):
            keys = mix64(keys + tagged_registers[:, row :: self.rows])
        return keys.view(np.int64)

    def chance_collisions(self, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        """Return the expected number of register collisions between two disjoint sets of the given sizes.

        A bucket's minimum is approximately exponentially distributed. The mantissa divides each power-of-two
        interval into equal-width bins, and two minima collide if they fall into the same bin.
        """
        rate_a = size_a[:, None] / self.buckets
        rate_b = size_b[:, None] / self.buckets
        interval_starts = 0.5 ** np.arange(1, _VALUE_BITS + 1)
        density_overlap = (
            rate_a
            * rate_b
            / (rate_a + rate_b)
            * (
                np.exp(-(rate_a + rate_b) * interval_starts)
                - np.exp(-(rate_a + rate_b) * 2 * interval_starts)
            )
        )
        return (
            self.buckets
            * (density_overlap * interval_starts).sum(axis=1)
            / (1 << MANTISSA_BITS)
        )

    def similarity(
        self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of pairs of non-empty sets, correcting for chance collisions."""
        n_matching = ((a == b) & (a != 0)).sum(axis=1)
        n_nonempty = ((a | b) != 0).sum(axis=1)
        return (
            np.maximum(n_matching - self.chance_collisions(size_a, size_b), 0)
            / n_nonempty
        )

    def lowest_estimate(self, similarity: float) -> float:
        """Return a high-confidence lower bound on the estimate, about five standard errors below ``similarity``."""
        return (
            similarity
            - 5 * (similarity * (1 - similarity) / self.buckets) ** 0.5
            - 1 / self.buckets
        )
