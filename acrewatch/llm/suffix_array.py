"""Generalized suffix arrays over multiple sequences, built by prefix doubling."""

from __future__ import annotations

import math

import numpy as np

from acrewatch.llm.arrays import mark_run_starts


def _stable_sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. Packing both into one integer sorts several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def suffix_array(symbols: np.ndarray, depth: float = math.inf) -> np.ndarray:
    """Return the start positions of all suffixes, sorted ascending by at least their first ``depth`` symbols.

    Symbols are positive, and each sequence is terminated by a 0. A suffix ends at its terminator, and ties
    between identical suffixes are broken by position.
    """
    count = len(symbols)
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    prefix_length = max(1, (63 - count.bit_length()) // symbol_bits)
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = symbols.astype(np.int64)
    last_symbols = symbols
    for offset in range(1, prefix_length):
        last_symbols = padded[offset : offset + count] * (last_symbols != 0)
        keys <<= symbol_bits
        keys |= last_symbols

    keys, positions = _stable_sort_with_indices(keys)
    is_group_start = mark_run_starts(keys) | (keys & (1 << symbol_bits) - 1 == 0)
    order = positions.copy()
    rank = np.empty(count, np.int64)
    rows = np.arange(count)
    while prefix_length < depth:
        group = np.maximum.accumulate(rows * is_group_start)
        rank[positions] = group
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if not len(tied):
            break
        rows, positions = rows[tied], positions[tied]
        keys, permutation = _stable_sort_with_indices(
            group[tied] * count + rank[positions + prefix_length]
        )
        order[rows] = positions = positions[permutation]
        is_group_start = mark_run_starts(keys)
        prefix_length = 2 * prefix_length
    return order


def find_lower_bounds(
    symbols: np.ndarray,
    order: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    depth: int,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary-search all row ranges at once for the first suffix whose symbol at offset ``depth`` is >= its target.

    The suffixes in each range must share their first ``depth`` symbols, none of which may be 0.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        below_target = symbols[order[middle] + depth] < targets[active]
        low[active[below_target]] = middle[below_target] + 1
        high[active[~below_target]] = middle[~below_target]
        active = active[low[active] < high[active]]
    return low
