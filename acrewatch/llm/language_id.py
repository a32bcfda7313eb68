"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram's vector is the element-wise product of its letter
vectors, each rotated by its position, and a text's profile is the sum of its n-gram vectors. A language's
prototype is the sum of its texts' profiles, and texts are classified by cosine similarity to the prototypes.
Vectors are derived from code points, so model size is independent of the script and the amount of training text.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    numbered,
    lengths_to_offsets,
)
from acrewatch.llm.frames import (
    split_batches,
    map_batches,
    stored,
    text_or_empty,
    with_computed_columns,
)
from acrewatch.sources.workspace import scratch_folder

UNDETERMINED = "und"
# Exceeds the number of real languages. Caps the model size if the label column holds something else.
MAX_LANGUAGES = 8192

_BLANK = 0
# Counts are stored in a dense text-by-n-gram matrix, so batches are limited to 128 texts.
_BATCH_BYTES, _ROW_BYTES = 512 << 10, 4 << 10
_NGRAMS_PER_MATMUL = 256


@cache
def _letter_codes() -> np.ndarray:
    """Return a code point lookup table that maps letters to themselves and everything else to ``_BLANK``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return np.where(np.strings.isalpha(code_points.view("<U1")), code_points, _BLANK)


@dataclass(frozen=True)
class NGramVectorizer:
    """Encodes texts as vectors of size ``dimensions``, using n-grams of ``gram`` lowercase letters and blanks."""

    dimensions: int = 2048
    gram: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 64 or self.gram < 2:
            raise ValueError(
                "Dimensions must be a multiple of 64, and an n-gram needs at least 2 letters"
            )

    def profiles(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum the text profiles into one row per group ID. Groups without letters get a zero vector."""
        letters = self._letters(texts)
        n_windows = len(letters.values) - self.gram + 1
        hashes = np.zeros(n_windows, np.uint64)
        for position in range(self.gram):
            hashes *= GOLDEN_RATIO_64
            hashes += letters.values[position : position + n_windows]
        ngram_ids, unique_hashes = numbered(hashes)
        ngram_starts = np.empty(len(unique_hashes), np.int64)
        ngram_starts[ngram_ids] = np.arange(n_windows)
        ngrams = letters.values[ngram_starts[:, None] + np.arange(self.gram)]

        flat_indices = (
            np.repeat(group_ids.astype(np.int64) * len(unique_hashes), letters.lengths)[
                :n_windows
            ]
            + ngram_ids
        )
        counts = np.bincount(
            flat_indices, minlength=(group_ids.max() + 1) * len(unique_hashes)
        ).reshape(-1, len(unique_hashes))
        # Ignore n-grams with consecutive blanks, which reflect formatting rather than language and also separate texts.
        is_blank = ngrams == _BLANK
        is_informative = ~(is_blank[:, :-1] & is_blank[:, 1:]).any(axis=1)
        return self._bundled(counts.astype(np.float32) * is_informative, ngrams)

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return bit-packed vectors for the code points. A set bit represents -1, so multiplication is XOR."""
        hash_inputs = code_points.astype(np.uint64)[:, None] << 32 | np.arange(
            self.dimensions // 64, dtype=np.uint64
        )
        return (
            mix64(mix64(hash_inputs + GOLDEN_RATIO_64) + np.uint64(self.seed))
            .astype("<u8")
            .view(np.uint8)
        )

    def _letters(self, texts: pa.Array) -> RaggedArray:
        """Convert each text to blank-padded lowercase code points, replacing non-letters with blanks."""
        padded_texts = [
            f" {str(text, 'utf-8', 'replace').lower()}{' ' * self.gram}"
            for text in RaggedArray.from_binary(texts)
        ]
        code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
        return RaggedArray(
            _letter_codes().take(code_points),
            lengths_to_offsets(np.array([len(text) for text in padded_texts])),
        )

    def _bundled(self, counts: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Bind letter vectors into n-gram vectors in chunks, and sum them weighted by each row of ``counts``."""
        letter_ids, alphabet = numbered(ngrams.ravel())
        rotated_vectors = [
            np.roll(self.letter_vectors(alphabet), position, axis=1)
            for position in range(self.gram)
        ]
        letter_ids, negative_counts = letter_ids.reshape(ngrams.shape), np.zeros(
            (len(counts), self.dimensions), np.float32
        )
        for start in range(0, len(ngrams), _NGRAMS_PER_MATMUL):
            chunk = slice(start, start + _NGRAMS_PER_MATMUL)
            ngram_vectors = reduce(
                np.bitwise_xor,
                (
                    vectors[letter_ids[chunk, position]]
                    for position, vectors in enumerate(rotated_vectors)
                ),
            )
            negative_counts += counts[:, chunk] @ np.unpackbits(
                ngram_vectors, axis=1
            ).astype(np.float32)
        return counts.sum(axis=1, dtype=np.float64, keepdims=True) - 2 * negative_counts


@dataclass(frozen=True)
class LanguagePrototypes:
    """A trained model: language labels in alphabetical order, with one unit-length row vector per language."""

    profiler: NGramVectorizer
    languages: tuple[str, ...]
    vectors: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        profiles = self.profiler.profiles(texts, np.arange(len(texts)))
        similarities = _normalize_rows(profiles) @ self.vectors.T
        label_indices = np.where(
            profiles.any(axis=1), similarities.argmax(axis=1), len(self.languages)
        )
        return pa.array([*self.languages, UNDETERMINED]).take(
            label_indices
        ), similarities.max(axis=1).clip(0, 1)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def train_languages(
    docs: DataFrame,
    label_col: str = "lang",
    vectorizer: NGramVectorizer = NGramVectorizer(),
) -> LanguagePrototypes:
    """Train language prototypes on the full text of all labelled rows, skipping labels whose texts have no letters.

    Each task pre-aggregates to one vector per language, so a dominant language does not become a hot key.
    """

    def aggregate_partition(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in split_batches(batches, "text", _BATCH_BYTES, _ROW_BYTES):
            labels = batch["label"].dictionary_encode()
            profiles = vectorizer.profiles(
                batch["text"], labels.indices.to_numpy()
            ).astype(np.int64)
            for language, profile in zip(labels.dictionary.to_pylist(), profiles):
                if profile.any():
                    totals[language] = totals.get(language, 0) + profile
        yield list(totals), list(totals.values())

    labelled_df = docs.select(
        F.col(label_col).cast("string").alias("label"), text_or_empty().alias("text")
    ).dropna()
    with scratch_folder(docs.sparkSession) as scratch_dir:
        partial_sums_df = stored(
            map_batches(
                labelled_df, aggregate_partition, "label string, profile array<long>"
            ),
            scratch_dir,
        )
        if partial_sums_df.select("label").distinct().count() > MAX_LANGUAGES:
            raise ValueError(
                f"The column {label_col} has over {MAX_LANGUAGES} values, so it cannot hold languages"
            )
        exploded_df = partial_sums_df.select(
            "label", F.posexplode("profile").alias("dimension", "value")
        )
        sums = (
            exploded_df.groupBy("label", "dimension")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
    sums = sums.sort_by([("label", "ascending"), ("dimension", "ascending")])
    vectors = (
        sums["value"].to_numpy().reshape(-1, vectorizer.dimensions).astype(np.float64)
    )
    return LanguagePrototypes(
        vectorizer, tuple(sums["label"].unique().to_pylist()), _normalize_rows(vectors)
    )


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (cosine similarity from 0 to 1), based only on the full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    Ties are broken alphabetically. Rows are processed independently, so duplicate rows and null IDs
    are preserved, and empty input gives empty output.
    """
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(prototypes)

    def predict_batch(texts):
        return broadcast_prototypes.value.predict(texts)

    return with_computed_columns(
        docs,
        text_or_empty(),
        predict_batch,
        "lang_pred string, score double",
        _BATCH_BYTES,
        _ROW_BYTES,
    )


def filter_known_languages(
    docs: DataFrame, prototypes: LanguagePrototypes, min_score: float = 0.1
) -> DataFrame:
    """Keep the documents that score at least ``min_score`` for a known language, preserving the input columns.

    The cosine similarity of unrelated vectors has a standard deviation of ``1 / sqrt(dimensions)``, about 0.02.
    If the model is empty, there is nothing to compare against, so only texts without letters are dropped.
    """
    if not prototypes.languages:
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    predictions_df = identify_languages(
        docs.select("text", F.struct("*").alias("row")), prototypes
    )
    return predictions_df.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")
