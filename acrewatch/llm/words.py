"""Split batches of texts into words, lowercasing ASCII letters."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from acrewatch.llm.arrays import RaggedArray, lengths_to_offsets, find_true_runs

# Word separator sets: whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words(NamedTuple):
    """The words in a batch of texts. Text ``i`` spans the words from ``offsets[i]`` up to ``offsets[i + 1]``."""

    spellings: RaggedArray
    offsets: np.ndarray

    def hashed(self) -> RaggedArray:
        """Return the 64-bit word hashes for each text."""
        return RaggedArray(self.spellings.hashes(), self.offsets)

    def numbered(self) -> tuple[RaggedArray, pa.Array]:
        """Return each text as zero-terminated, 1-based word ids, and the batch vocabulary in id order."""
        encoded = self.spellings.to_binary().dictionary_encode()
        return (
            RaggedArray(encoded.indices.to_numpy() + 1, self.offsets).terminated(),
            encoded.dictionary,
        )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into non-empty words on separator bytes. Space is always a separator; nulls yield no words."""
    raw = RaggedArray.from_binary(texts)
    normalized = b" ".join(raw).translate(
        bytes.maketrans(separators, b" " * len(separators)).lower()
    )
    starts, ends = find_true_runs(np.frombuffer(normalized, np.uint8) != ord(" "))
    words = RaggedArray(
        np.frombuffer(normalized.translate(None, b" "), np.uint8),
        lengths_to_offsets(ends - starts),
    )
    return Words(words, np.searchsorted(starts, raw.offsets + np.arange(len(raw) + 1)))
