"""Vectorised NumPy utilities for ragged data, so tasks avoid Python loops over words or bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to a segment id for each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Segments may be empty, and unsigned sums wrap on overflow."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where any key differs from the previous row."""
    is_run_start = np.ones(len(keys[0]), bool)
    np.not_equal(keys[0][1:], keys[0][:-1], out=is_run_start[1:])
    for key in keys[1:]:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to offsets, including the final end offset."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For integers, sorting is faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values, returning dense codes and the distinct values in code order."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight`` each. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def compress_int32(values: np.ndarray) -> bytes:
    """Byte-shuffle 32-bit integers (group their bytes by significance) and compress them with zstd."""
    return pa.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def decompress_int32(compressed: bytes | pa.Buffer, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 4 * count, "zstd"), np.uint8
    ).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<i4").ravel()


def unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of a zero-padded copy of the data, where element ``i`` is the value at byte offset ``i``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def window_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length``-byte window at each start offset."""
    words = unaligned_view(data, "<u8")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = mix64(
            hashes
            + GOLDEN_RATIO_64
            + (words[starts + offset] & _LOW_BYTE_MASKS[min(length - offset, 8)])
        )
    return hashes


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences in one flat array: sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, array: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> RaggedArray:
        """Read an Arrow string or binary array as numeric sequences. Nulls become empty sequences."""
        array = pc.fill_null(array.cast(pa.large_binary()), b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offset_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_rows(cls, matrix: np.ndarray) -> RaggedArray:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[index] for index in range(len(self)))

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence containing each flat-array position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.from_binary(
            self.to_binary().take(indices), self.values.dtype.str
        )

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Copy the given slices of the flat array into a new ragged array."""
        return RaggedArray(
            self.values[ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def joined(self, offsets: np.ndarray) -> RaggedArray:
        """Concatenate each group of sequences delimited by consecutive ``offsets``."""
        return RaggedArray(self.values, self.offsets[offsets])

    def terminated(self, num_zeros: int = 1) -> RaggedArray:
        """Return a copy with ``num_zeros`` zero terminators appended to each sequence."""
        values = np.insert(self.values, np.repeat(self.offsets[1:], num_zeros), 0)
        return RaggedArray(
            values, self.offsets + num_zeros * np.arange(len(self.offsets))
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each byte sequence by mixing and summing its eight-byte chunks."""
        chunk_counts = (self.lengths + 7) >> 3
        chunk_offsets = lengths_to_offsets(chunk_counts)
        positions = 8 * np.arange(chunk_offsets[-1]) + np.repeat(
            self.starts - 8 * chunk_offsets[:-1], chunk_counts
        )
        remaining_bytes = np.repeat(self.offsets[1:], chunk_counts) - positions
        chunks = (
            unaligned_view(self.values, "<u8")[positions]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return segment_sums(
            mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64),
            chunk_offsets,
        )
