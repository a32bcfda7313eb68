"""A caching wrapper around a ``tokenizers`` model that avoids re-encoding duplicate text chunks."""

from __future__ import annotations

import json
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from acrewatch.llm.arrays import RaggedArray, lengths_to_offsets, slice_by_weight

_CALL_BYTES = 16 << 10


def _byte_class(members: bytes) -> bytes:
    return bytes(code in members for code in range(256))


_ALPHANUMERIC = _byte_class((string.ascii_letters + string.digits).encode())
_PUNCTUATION = _byte_class(string.punctuation.encode())
# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_VISIBLE_LEAD_BYTES = _byte_class(
    bytes(code for code in range(0x21, 0x100) if code not in _SPACE_LEAD_BYTES)
)


def _find_safe_split_offsets(texts: RaggedArray) -> np.ndarray:
    """Find offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These are: before a space followed by a visible character, between an ASCII letter or digit and
    punctuation, and between either of those and a newline.
    """
    raw_bytes = texts.values.tobytes()
    is_alnum, is_punct, is_visible = (
        np.frombuffer(raw_bytes.translate(table), bool)
        for table in (_ALPHANUMERIC, _PUNCTUATION, _VISIBLE_LEAD_BYTES)
    )
    is_split = np.zeros(len(raw_bytes) + 1, bool)
    is_split[:-2] = (texts.values[:-1] == ord(" ")) & is_visible[1:]
    is_split[texts.offsets[1:] - 1] = False
    is_split[1:-1] |= is_alnum[:-1] & is_punct[1:] | (is_alnum | is_punct)[:-1] & (
        texts.values[1:] == ord("\n")
    )
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)


class ChunkTokenizer:
    """A caching tokenizer that matches ``tokenizers`` on whole texts, with no special tokens added or recognised.

    A plain byte-level model encodes the chunks delimited by :func:`_find_safe_split_offsets` independently.
    A small set of chunks makes up most of a corpus, so chunks and their token ids are cached, up to
    ``memory_bytes``. Other models fall back to encoding whole texts.
    """

    def __init__(self, path: str, memory_bytes: int = 48 << 20) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._memory_bytes = memory_bytes
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._cuts_are_safe = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
        )
        self._chunks = self._ids = pa.array([], pa.large_binary())

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.from_binary(texts)
        if not self._cuts_are_safe:
            return self._ask_library(text_bytes.to_binary())
        split_offsets = _find_safe_split_offsets(text_bytes)
        chunks = (
            RaggedArray(text_bytes.values, split_offsets)
            .to_binary()
            .dictionary_encode()
        )
        return (
            self._look_up(chunks.dictionary)
            .take(chunks.indices)
            .joined(np.searchsorted(split_offsets, text_bytes.offsets))
        )

    def _look_up(self, chunks: pa.Array) -> RaggedArray:
        """Return token ids for distinct chunks, encoding cache misses. Evict the newest half of the cache when full."""
        match_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(cache_misses)
        )
        self._ids = pa.concat_arrays(
            [self._ids, self._ask_library(cache_misses).to_binary()]
        )
        self._chunks = pa.concat_arrays([self._chunks, cache_misses])
        ids = RaggedArray.from_binary(self._ids.take(cache_indices), "<u4")
        if self._chunks.nbytes + self._ids.nbytes > self._memory_bytes:
            self._chunks, self._ids = (
                self._chunks[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        # Each lookup copies the cache, so release the memory used by the previous copy.
        pa.default_memory_pool().release_unused()
        return ids

    def _ask_library(self, texts: pa.Array) -> RaggedArray:
        ids, lengths = [np.empty(0, "<u4")], []
        for batch_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), _CALL_BYTES
        ):
            strings = [
                text.decode(errors="replace")
                for text in texts[batch_slice].to_numpy(zero_copy_only=False)
            ]
            batch_ids = [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
            lengths += map(len, batch_ids)
        return RaggedArray(
            np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))
        )
