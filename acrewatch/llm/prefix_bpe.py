"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is *compatible*: encoding the
pair's bytes returns the same two tokens. Each prefix of a text therefore has one valid last token: the only one
that ends there and is compatible with the last token of the preceding bytes. A table of these tokens holds the
encodings of all prefixes. Appends extend the table, and edits recompute it only until it matches the old entries.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from acrewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    numbered,
    lengths_to_offsets,
)

# Pre-tokenisation pattern of the public byte-level vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1
_MEMO_BITS = 21
_RECENT_ANSWERS = 1 << 15
# Pieces up to this length use the vectorised path. Longer ones are too rare to batch efficiently.
_SIDE_BY_SIDE_BYTES = 192


class _MemoizedFunction:
    """Apply a function of two integers element-wise to arrays, caching recent results in a fixed-size hash table."""

    def __init__(self, function: Callable[[int, int], int], dtype: type) -> None:
        self._function = function
        self._keys = np.full(1 << _MEMO_BITS, -1, np.int64)
        self._results = np.zeros(1 << _MEMO_BITS, dtype)

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _MEMO_BITS)).view(
            np.int64
        )

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = self._slots(keys)
        results = self._results[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            inverse, new_keys = numbered(keys[misses])
            new_results = np.array(
                [self._function(*divmod(key, 1 << 32)) for key in new_keys.tolist()]
            )
            results[misses] = new_results[inverse]
            unique_slots, key_indices = np.unique(
                self._slots(new_keys), return_index=True
            )
            self._keys[unique_slots], self._results[unique_slots] = (
                new_keys[key_indices],
                new_results[key_indices],
            )
        return results


class _TokenRules:
    """Lookups for the tokens that end at a byte position and for token pair compatibility."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self.longest_token = max(map(len, tokens))
        self._merges: dict[int, list | None] = {}
        # Aho-Corasick automaton states: every token prefix, starting with the empty prefix.
        self._beginnings = sorted(
            {token[:size] for token in tokens for size in range(len(token) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._beginnings)}
        self.longest_match = np.array(
            [self._longest_ending(prefix, self.ranks) for prefix in self._beginnings]
        )
        self.next_shorter = np.array(
            [self._longest_ending(token[1:], self.ranks) for token in tokens]
        )
        self.step_all, self.fit_all = _MemoizedFunction(
            self._step, np.int32
        ), _MemoizedFunction(self._fits, bool)
        self.step, self.fits = map(lru_cache(_RECENT_ANSWERS), (self._step, self._fits))

    @staticmethod
    def _longest_ending(text: bytes, lookup: Mapping[bytes, int]) -> int:
        while text and text not in lookup:
            text = text[1:]
        return lookup.get(text, _NO_TOKEN)

    def _step(self, state: int, byte: int) -> int:
        return self._longest_ending(
            self._beginnings[state] + bytes([byte]), self._states
        )

    def _history(self, token: int) -> list | None:
        """Return (next merge rank, first part, last part) per merge stage, or None if merges cannot build the token."""
        if token not in self._merges:
            parts = [bytes([byte]) for byte in self.tokens[token]]
            stages = []
            while True:
                candidates = [
                    (self.ranks.get(a + b, math.inf), pos)
                    for pos, (a, b) in enumerate(pairwise(parts))
                ]
                rank, pos = min(candidates, default=(math.inf, 0))
                stages.append((rank, parts[0], parts[-1]))
                if rank == math.inf:
                    break
                parts[pos : pos + 2] = [self.tokens[rank]]
            self._merges[token] = stages if len(parts) == 1 else None
        return self._merges[token]

    def _fits(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary while both tokens are built. Rank ties go to the leftmost merge."""
        history = self._history(right)
        if history is None or left == _NO_TOKEN:
            return history is not None
        left_stages = iter(self._history(left))
        right_stages = iter(history)
        (left_rank, _, left_suffix), (right_rank, right_prefix, _) = next(
            left_stages
        ), next(right_stages)
        while True:
            boundary_rank = self.ranks.get(left_suffix + right_prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, right_prefix, _ = next(right_stages)
            elif left_rank < math.inf:
                left_rank, _, left_suffix = next(left_stages)
            else:
                return True


class Encoder:
    """A BPE encoder defined by a vocabulary and a split pattern. Token ids are merge ranks and match ``tiktoken``."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.vocabulary = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        self.pattern = regex.compile(pattern)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Encoder:
        """Load an encoder from a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "pattern": self.pattern}

    @cached_property
    def rules(self) -> _TokenRules:
        return _TokenRules(self.vocabulary.fill_null(b"").to_pylist())

    @cached_property
    def _sizes(self) -> np.ndarray:
        return RaggedArray.from_binary(self.vocabulary).lengths

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Duplicate pieces within the batch are encoded only once."""
        strings = (
            str(text, "utf-8", "replace") for text in RaggedArray.from_binary(texts)
        )
        pieces = [
            pa.array(self.pattern.findall(text), pa.large_binary()) for text in strings
        ]
        dict_encoded = (
            pa.chunked_array(pieces, pa.large_binary())
            .combine_chunks()
            .dictionary_encode()
        )
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.joined(
            lengths_to_offsets(
                np.array([len(text_pieces) for text_pieces in pieces], np.int64)
            )
        )

    def decode(self, ids: RaggedArray) -> RaggedArray:
        tokens = self.vocabulary.take(ids.values)
        if tokens.null_count:
            raise IndexError("An id is not in the vocabulary")
        return RaggedArray.from_binary(tokens).joined(ids.offsets)

    def _encode_pieces(self, piece_bytes: pa.Array) -> RaggedArray:
        pieces = RaggedArray.from_binary(piece_bytes)
        first = pieces.starts
        last = pieces.offsets[1:] - 1
        is_short = pieces.lengths <= _SIDE_BY_SIDE_BYTES
        # A piece found in the vocabulary is encoded as that token, even if merging would not produce it.
        exact_ids = (
            pc.index_in(piece_bytes, self.vocabulary).fill_null(_NO_TOKEN).to_numpy()
        )
        needs_split = (exact_ids == _NO_TOKEN) & (last >= first)
        token_by_end = np.full(len(pieces.values), _NO_TOKEN, np.int32)
        token_by_end[last[exact_ids != _NO_TOKEN]] = exact_ids[exact_ids != _NO_TOKEN]

        for row in np.flatnonzero(needs_split & ~is_short):
            ids = PrefixTable(self, pieces[row].tobytes()).ids()
            token_by_end[first[row] + np.cumsum(self._sizes[ids]) - 1] = ids

        first = first[needs_split & is_short]
        pos = last[needs_split & is_short]
        last_tokens = self._last_tokens(pieces.values, first, pos)
        while len(pos):
            token_by_end[pos] = last_tokens[pos]
            pos = pos - self._sizes[last_tokens[pos]]
            first, pos = first[pos >= first], pos[pos >= first]
        ends = np.flatnonzero(token_by_end != _NO_TOKEN)
        return RaggedArray(
            token_by_end[ends].astype("<u4"), np.searchsorted(ends, pieces.offsets)
        )

    def _last_tokens(
        self, data: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Find the valid last token at each byte from ``first`` to ``last`` inclusive, trying longer tokens first."""
        rules = self.rules
        last_tokens = np.empty(len(data), np.int32)
        pos = first
        state = np.zeros(len(first), np.int32)
        prefix_length = 1
        while len(pos):
            state = rules.step_all(state, data[pos])
            pending = pos
            candidate = rules.longest_match[state]
            while len(pending):
                last_tokens[pending] = candidate
                size = self._sizes[candidate]
                prev_token = np.where(
                    size < prefix_length, last_tokens[pending - size], _NO_TOKEN
                )
                incompatible = np.flatnonzero(~rules.fit_all(prev_token, candidate))
                pending = pending[incompatible]
                candidate = rules.next_shorter[candidate[incompatible]]
            active = np.flatnonzero(pos < last)
            pos = pos[active] + 1
            last = last[active]
            state = state[active]
            prefix_length = prefix_length + 1
        return last_tokens


class PrefixTable:
    """The valid last token of every prefix of one piece of text, updated incrementally on appends and edits."""

    def __init__(self, encoder: Encoder, data: bytes = b"") -> None:
        self._rules = encoder.rules
        self.data = bytearray()
        self._last, self._states = [_NO_TOKEN], [0]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Extend the table with ``data``, leaving existing entries unchanged."""
        rules, last_tokens = self._rules, self._last
        self.data += data
        for byte in data:
            self._states.append(rules.step(self._states[-1], byte))
            token = int(rules.longest_match[self._states[-1]])
            while not rules.fits(last_tokens[-len(rules.tokens[token])], token):
                token = int(rules.next_shorter[token])
            last_tokens.append(token)

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Replace the bytes from ``start`` to ``end`` with ``data`` and return the number of entries computed.

        An entry's lookback is bounded by the maximum token length, so once that many consecutive
        entries match the old table, the rest of it can be reused.
        """
        tail = self.data[end:]
        old_last_tokens = self._last[end + 1 :]
        old_states = self._states[end + 1 :]
        del self.data[start:], self._last[start + 1 :], self._states[start + 1 :]
        self.append(data)
        n_recomputed = n_matching = 0
        while n_recomputed < len(tail) and n_matching < self._rules.longest_token:
            self.append(tail[n_recomputed : n_recomputed + 1])
            n_matching = (
                n_matching + 1 if self._last[-1] == old_last_tokens[n_recomputed] else 0
            )
            n_recomputed += 1
        self.data += tail[n_recomputed:]
        self._last += old_last_tokens[n_recomputed:]
        self._states += old_states[n_recomputed:]
        return len(data) + n_recomputed

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids of the piece, or of its first ``length`` bytes."""
        pos = len(self.data) if length is None else length
        ids = []
        if (exact_id := self._rules.ranks.get(bytes(self.data[:pos]))) is not None:
            return [exact_id]
        while pos:
            ids.append(self._last[pos])
            pos -= len(self._rules.tokens[ids[-1]])
        return ids[::-1]


def _common_prefix_suffix_lengths(old: Sequence, new: Sequence) -> tuple[int, int]:
    """Return the lengths of the common prefix and of the common suffix that does not overlap it."""
    min_len = min(len(old), len(new))
    prefix_len = next((i for i in range(min_len) if old[i] != new[i]), min_len)
    return prefix_len, next(
        (i for i in range(min_len - prefix_len) if old[-1 - i] != new[-1 - i]),
        min_len - prefix_len,
    )


class EditableText:
    """Text whose token ids are updated incrementally on appends and edits. Only changed pieces are re-encoded."""

    def __init__(self, encoder: Encoder, text: str = "") -> None:
        self._encoder = encoder
        self._tables = []
        self.text = ""
        self.append(text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        self.text = self.text[:start] + text + self.text[end:]
        pieces = [piece.encode() for piece in self._encoder.pattern.findall(self.text)]
        n_prefix_pieces, n_suffix_pieces = _common_prefix_suffix_lengths(
            [table.data for table in self._tables], pieces
        )
        changed = slice(n_prefix_pieces, len(self._tables) - n_suffix_pieces)
        reusable_tables = iter(self._tables[changed])
        new_tables = []
        for piece in pieces[n_prefix_pieces : len(pieces) - n_suffix_pieces]:
            table = next(reusable_tables, None) or PrefixTable(self._encoder)
            prefix_len, suffix_len = _common_prefix_suffix_lengths(table.data, piece)
            table.replace(
                prefix_len,
                len(table.data) - suffix_len,
                piece[prefix_len : len(piece) - suffix_len],
            )
            new_tables.append(table)
        self._tables[changed] = new_tables

    def ids(self) -> list[int]:
        return [token for table in self._tables for token in table.ids()]
