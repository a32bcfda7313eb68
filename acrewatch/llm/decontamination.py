"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task processes the corpus in shards of a few megabytes, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled. The benchmark
is split into blocks by byte size and broadcast, with one pass over the corpus per block.

Text is split into words on ASCII punctuation, control characters and spaces, and A-Z is lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.llm.arrays import (
    RaggedArray,
    mark_run_starts,
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)
from acrewatch.llm.frames import (
    unique_column_name,
    stored,
    text_or_empty,
    with_computed_columns,
)
from acrewatch.llm.suffix_array import find_lower_bounds, suffix_array
from acrewatch.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from acrewatch.sources.workspace import SharedPath, step_folder

_MATCHES_TYPE = (
    "array<struct<start: long, n_words: long, item_id: string, item_start: long>>"
)


class _BenchmarkBlock(NamedTuple):
    """Benchmark items encoded as word IDs, with the suffixes to search for and their minimum match lengths."""

    item_ids: pa.Array
    words: RaggedArray
    vocabulary: pa.Array
    suffixes: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkBlock:
        words, vocabulary = split_words(
            items["text"], ASCII_NON_ALPHANUMERIC
        ).numbered()
        min_lengths = np.minimum(words.lengths - 1, window)
        window_counts = np.where(min_lengths > 0, words.lengths - min_lengths, 0)
        suffixes = ranges(words.starts, window_counts)
        return cls(
            items["item_id"].combine_chunks(),
            words,
            vocabulary,
            suffixes,
            np.repeat(min_lengths, window_counts),
        )


class _Hits(NamedTuple):
    """Suffix array ranges ``[low, high)`` that match ``n_words`` words of an item's ``suffix``, shortest match first."""

    suffix: np.ndarray
    low: np.ndarray
    high: np.ndarray
    n_words: np.ndarray


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag documents that contain ``window`` consecutive words of a benchmark item, or a shorter item in full.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Adds or replaces these columns:

    - ``n_words``: the word count; ``n_hit``: the words covered by a match; ``contaminated``: whether any match exists.
    - ``item_ids``: the IDs of the matching items, as sorted strings.
    - ``matches``: the maximal exact matches (those not contained in another match from the same block), with
      their zero-based word offsets in the document and in one matching item.

    Null texts have no words, and items without words never match. Items with the same ID are treated as one.
    An item with a null ID flags documents but is omitted from ``item_ids``. Documents are processed
    independently, so duplicate rows and null IDs are preserved. Either input may be empty. ``shard_bytes`` and
    ``block_bytes`` only control how the work is partitioned.
    """
    n_words_col, matches_col, item_ids_col, new_matches_col, new_ids_col = (
        unique_column_name(docs, prefix)
        for prefix in ("words", "matches", "items", "new_matches", "new_items")
    )
    schema_ddl = f"{n_words_col} long, {new_matches_col} {_MATCHES_TYPE}, {new_ids_col} array<string>"
    marked_df = docs.withColumns(
        {
            matches_col: F.array().cast(_MATCHES_TYPE),
            item_ids_col: F.array().cast("array<string>"),
        }
    )
    spark, checkpoint_dir = docs.sparkSession, None
    for block_index, block in enumerate(
        _partition_benchmark(benchmark, window, block_bytes)
    ):
        if block_index:
            # Each checkpoint is as large as the corpus, so keep only the latest.
            previous_dir = checkpoint_dir
            checkpoint_dir = step_folder(spark)
            marked_df = stored(marked_df, checkpoint_dir)
            if previous_dir:
                SharedPath(spark, previous_dir).remove()
        broadcast_block = spark.sparkContext.broadcast(block)
        marked_df = with_computed_columns(
            marked_df,
            text_or_empty(),
            lambda texts, bc=broadcast_block: _search_shard(texts, bc.value),
            schema_ddl,
            shard_bytes,
        )
        merged_columns = {
            matches_col: F.concat(matches_col, new_matches_col),
            item_ids_col: F.array_union(item_ids_col, new_ids_col),
        }
        marked_df = marked_df.withColumns(merged_columns).drop(
            new_matches_col, new_ids_col
        )
    output_columns = {
        "n_words": F.col(n_words_col),
        "n_hit": _count_covered_words(F.sort_array(matches_col)),
        "contaminated": F.size(matches_col) > 0,
        "item_ids": F.sort_array(F.array_compact(item_ids_col)),
        "matches": F.sort_array(matches_col),
    }
    return marked_df.withColumns(output_columns).drop(
        n_words_col, matches_col, item_ids_col
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents flagged by :func:`mark_contamination`, preserving the input columns."""
    marked_df = mark_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, window
    )
    return marked_df.where(~F.col("contaminated")).select("row.*")


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start offset."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc.end, match.start + match.n_words)
        return F.struct(
            (acc.total + end - F.greatest(acc.end, match.start)).alias("total"),
            end.alias("end"),
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches,
        F.struct(zero.alias("total"), zero.alias("end")),
        merge_match,
        lambda acc: acc.total,
    )


def _partition_benchmark(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Deduplicate the benchmark items and hash-partition them into blocks of about ``block_bytes``."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_index in range(n_blocks):
        yield _BenchmarkBlock.of(
            items_df.where(
                F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_index
            ).toArrow(),
            window,
        )


def _search_shard(texts: pa.Array, block: _BenchmarkBlock) -> tuple:
    words, vocabulary = split_words(texts, ASCII_NON_ALPHANUMERIC).numbered()
    suffix_order = suffix_array(words.values, block.words.lengths.max(initial=0))
    # Map benchmark word IDs to this shard's IDs. Out-of-vocabulary words and item terminators map to 0.
    word_id_map = np.append(
        0, pc.index_in(block.vocabulary, vocabulary).fill_null(-1).to_numpy() + 1
    )
    hits = _search_suffix_array(
        words.values,
        suffix_order,
        word_id_map[block.words.values],
        block.suffixes,
        block.needed,
    )
    return (
        words.lengths - 1,
        _longest_matches(words, suffix_order, hits, block),
        _items_by_document(words, suffix_order, hits, block),
    )


def _search_suffix_array(
    words: np.ndarray,
    suffix_order: np.ndarray,
    item_words: np.ndarray,
    suffixes: np.ndarray,
    min_lengths: np.ndarray,
) -> _Hits:
    """Narrow each suffix's range word by word, recording a hit before it shrinks if the match is long enough.

    A suffix is skipped if any of its required words is missing from the shard. As in Manber and Myers (1993),
    the range for the first word comes from a lookup table.
    """
    cumulative_missing = lengths_to_offsets(item_words == 0)
    bucket_offsets = lengths_to_offsets(np.bincount(words))
    is_candidate = (
        cumulative_missing[suffixes + min_lengths] == cumulative_missing[suffixes]
    )
    suffixes = suffixes[is_candidate]
    min_lengths = min_lengths[is_candidate]
    low = bucket_offsets[item_words[suffixes]]
    high = bucket_offsets[item_words[suffixes] + 1]
    hit_chunks = [np.empty((4, 0), np.int64)]
    depth = 1
    while len(suffixes):
        next_words = item_words[suffixes + depth]
        search_end = np.where(next_words > 0, high, low)
        next_low = find_lower_bounds(
            words, suffix_order, low, search_end, depth, next_words
        )
        next_high = find_lower_bounds(
            words, suffix_order, next_low, search_end, depth, next_words + 1
        )
        is_hit = (depth >= min_lengths) & (next_high - next_low < high - low)
        hit_chunks.append(
            np.stack([suffixes, low, high, np.full(len(suffixes), depth)])[:, is_hit]
        )
        is_active = next_low < next_high
        suffixes = suffixes[is_active]
        min_lengths = min_lengths[is_active]
        low = next_low[is_active]
        high = next_high[is_active]
        depth = depth + 1
    return _Hits(*np.concatenate(hit_chunks, axis=1))


def _deduplicate_ranges(hits: _Hits) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the longest hit for each distinct range, and the range ID of every hit."""
    sort_order = np.lexsort((-hits.n_words, hits.high, hits.low))
    is_run_start = mark_run_starts(hits.low[sort_order], hits.high[sort_order])
    range_ids = np.empty(len(sort_order), np.int64)
    range_ids[sort_order] = np.cumsum(is_run_start) - 1
    return sort_order[is_run_start], range_ids


def _group_by_document(
    words: RaggedArray, doc_indices: np.ndarray, values: pa.Array
) -> pa.Array:
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(words))), values
    )


def _longest_matches(
    words: RaggedArray, suffix_order: np.ndarray, hits: _Hits, block: _BenchmarkBlock
) -> pa.Array:
    """Return each document's longest match per start offset, excluding those contained in an earlier match."""
    longest_hits = np.full(len(suffix_order), -1, np.int32)
    for hit in np.sort(_deduplicate_ranges(hits)[0]):
        longest_hits[hits.low[hit] : hits.high[hit]] = hit
    rows = np.flatnonzero(longest_hits >= 0)
    rows = rows[np.argsort(suffix_order[rows])]
    rows = rows[
        mark_run_starts(
            np.maximum.accumulate(suffix_order[rows] + hits.n_words[longest_hits[rows]])
        )
    ]
    starts = suffix_order[rows]
    suffixes = hits.suffix[longest_hits[rows]]
    doc_indices = words.owner_at(starts)
    item_indices = block.words.owner_at(suffixes)
    fields = {
        "start": starts - words.starts[doc_indices],
        "n_words": hits.n_words[longest_hits[rows]],
        "item_id": block.item_ids.take(item_indices),
        "item_start": suffixes - block.words.starts[item_indices],
    }
    return _group_by_document(
        words, doc_indices, pa.record_batch(fields).to_struct_array()
    )


def _items_by_document(
    words: RaggedArray, suffix_order: np.ndarray, hits: _Hits, block: _BenchmarkBlock
) -> pa.Array:
    """Return the matching item IDs for each document. A range shared by several suffixes is resolved only once."""
    longest_hits, hit_range_ids = _deduplicate_ranges(hits)
    range_sizes = (hits.high - hits.low)[longest_hits]
    range_doc_pairs = distinct(
        lengths_to_segment_ids(range_sizes) << 32
        | words.owner_at(suffix_order[ranges(hits.low[longest_hits], range_sizes)])
    )
    docs_by_range = RaggedArray(
        range_doc_pairs & 0xFFFFFFFF,
        np.searchsorted(range_doc_pairs >> 32, np.arange(len(longest_hits) + 1)),
    )
    range_ids, item_indices = np.divmod(
        distinct(hit_range_ids << 32 | block.words.owner_at(hits.suffix)), 1 << 32
    )
    doc_indices = docs_by_range.take(range_ids)
    doc_indices, item_indices = np.divmod(
        distinct(
            doc_indices.values << 32 | np.repeat(item_indices, doc_indices.lengths)
        ),
        1 << 32,
    )
    return _group_by_document(words, doc_indices, block.item_ids.take(item_indices))
