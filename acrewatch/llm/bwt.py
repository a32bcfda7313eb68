"""Burrows-Wheeler transforms (BWT) of sharded byte strings, merged by interleave refinement.

The merge follows Holt and McMillan (2014), with the common prefix computation of Egidi and Manzini (2017):
row order is preserved within each shard, and only the interleaving is refined. The published methods gain
one byte of depth per pass. This implementation squares the successor maps, doubling the depth on each pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from acrewatch.llm.arrays import RaggedArray, mark_run_starts, ranges, run_offsets
from acrewatch.llm.suffix_array import suffix_array

# A symbol is a byte value plus one, or 0 for the string terminator. Seven symbols fit in an int64.
_SYMBOL_BITS = 9
_PACKED_SYMBOLS = 7


class BwtShard(NamedTuple):
    """The preceding symbol and position of each suffix in a shard, in sorted suffix order."""

    symbols: np.ndarray
    places: np.ndarray


class Interleave(NamedTuple):
    """The merged row order, with rows numbered consecutively across shards.

    ``common_prefix`` is the greatest refinement depth at which a row still matched the previous row.
    String terminators compare equal.
    """

    rows: np.ndarray
    common_prefix: np.ndarray


def transform(strings: RaggedArray, start_positions: np.ndarray) -> BwtShard:
    """Compute the BWT of a shard. Suffix positions for string ``i`` start at ``start_positions[i]``."""
    text = RaggedArray(strings.values + np.uint16(1), strings.offsets).terminated()
    suffix_order = suffix_array(text.values)
    return BwtShard(
        text.values[suffix_order - 1],
        ranges(start_positions, text.lengths)[suffix_order],
    )


def _first_symbols_and_successors(
    shards: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Recover each row's first symbol and successor row (the inverse LF mapping) from the BWTs alone."""
    first_symbols, successors, row_offset = [], [], 0
    for symbols in shards:
        successor = np.argsort(symbols, kind="stable")
        first_symbols.append(symbols[successor])
        num_terminators = len(symbols) - np.count_nonzero(symbols)
        successor[:num_terminators] = np.arange(num_terminators)
        successors.append(successor + row_offset)
        row_offset += len(symbols)
    return np.concatenate(first_symbols), np.concatenate(successors)


def _compose_successors(jump_table: dict[int, np.ndarray], distance: int) -> np.ndarray:
    """Return the successor map applied ``distance`` times, composing and caching powers in ``jump_table``."""
    if distance not in jump_table:
        longest_jump = max(jump for jump in jump_table if jump < distance)
        jump_table[distance] = jump_table[longest_jump][
            _compose_successors(jump_table, distance - longest_jump)
        ]
    return jump_table[distance]


def merge(shards: Sequence[np.ndarray], depth: int) -> Interleave:
    """Interleave the rows of BWT shards by the first ``depth`` symbols of their suffixes.

    Rows with equal prefixes at the current depth form a block. Each pass splits a block by the block ids of
    its rows' continuations. These keys are already sorted within each shard, so NumPy's stable sort only
    has to merge sorted runs.
    """
    first_symbols, successor = _first_symbols_and_successors(shards)
    jump_table = {1: successor}
    current_depth = 1
    keys = first_symbols.astype(np.int64)
    while current_depth < min(depth, _PACKED_SYMBOLS):
        step = min(current_depth, min(depth, _PACKED_SYMBOLS) - current_depth)
        keys = keys << step * _SYMBOL_BITS | keys[_compose_successors(jump_table, step)]
        current_depth += step

    common_prefix = np.zeros(len(keys), np.int32)
    while True:
        rows = np.argsort(keys, kind="stable")
        is_block_start = mark_run_starts(keys[rows])
        np.maximum(
            common_prefix, ~is_block_start * np.int32(current_depth), out=common_prefix
        )
        if current_depth == depth or is_block_start.all():
            return Interleave(rows, common_prefix)
        block_ids = np.empty(len(keys), np.int64)
        block_ids[rows] = np.cumsum(is_block_start)
        step = min(current_depth, depth - current_depth)
        keys = block_ids << 32 | block_ids[_compose_successors(jump_table, step)]
        current_depth += step


def mark_repeated_windows(
    strings: RaggedArray, length: int, num_shards: int
) -> np.ndarray:
    """Mark the start of each ``length``-byte window that duplicates an earlier one. Windows never span strings.

    Strings are assigned to shards round-robin, so duplicates tend to land in different shards. Sorting a
    shard then takes few passes, and the merge never compares more than ``length`` symbols.
    """
    shard_assignments = (
        np.arange(shard, len(strings), num_shards)
        for shard in range(min(num_shards, len(strings)))
    )
    bwt_shards = [
        transform(strings.take(indices), strings.starts[indices] + indices)
        for indices in shard_assignments
    ]
    interleave = merge([shard.symbols for shard in bwt_shards], length)
    positions = np.concatenate([shard.places for shard in bwt_shards])[interleave.rows]

    block_offsets = run_offsets(interleave.common_prefix < length)
    first_occurrences = np.repeat(
        np.minimum.reduceat(positions, block_offsets[:-1]), np.diff(block_offsets)
    )
    is_duplicate = np.empty(len(positions), bool)
    is_duplicate[positions] = positions > first_occurrences
    is_duplicate = np.delete(
        is_duplicate, strings.offsets[1:] + np.arange(len(strings))
    )
    tail_lengths = np.minimum(strings.lengths, length - 1)
    is_duplicate[ranges(strings.offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_duplicate
