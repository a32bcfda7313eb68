"""Corpus-wide exact substring deduplication.

A *window* is a substring of ``length`` bytes from one text. Repeated windows are detected by merging
Burrows-Wheeler transforms (:mod:`~acrewatch.llm.bwt`). A single merge over the whole corpus would shuffle
every byte on every pass, so the corpus is first partitioned into many small merge groups in a way that
keeps identical windows together:

1. Each window has an *anchor*, a substring chosen only by the window's content. Adjacent windows usually
   share an anchor. If an anchor occurs only once, its windows are unique and skip the merge.
2. Every other anchor is assigned a *home*, one of the text chunks that contain it. Windows are routed to
   the merge group of their anchor's home, so a long repeated passage is shuffled as a unit.
3. The windows of a frequent anchor are salted across many groups. The first occurrences in each group are
   then repartitioned, keyed on the full window, until no group is salted.

Hashes are used only for routing. Equality is always determined by comparing bytes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.llm import bwt
from acrewatch.llm.arrays import (
    RaggedArray,
    mark_run_starts,
    unaligned_view,
    ranges,
    run_offsets,
    find_true_runs,
    window_hashes,
)
from acrewatch.llm.frames import (
    split_batches,
    document_key,
    let,
    map_batches,
    map_groups,
    unique_column_name,
    stored,
    text_or_empty,
)
from acrewatch.operators.joins import prepare_for_skew_join
from acrewatch.sources.workspace import scratch_folder

# Texts are split into overlapping chunks of this many windows. A window range is packed as first << 16 | end.
_WINDOWS_PER_CHUNK = 4096
_GRAM_BYTES = 4
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 128 << 10
_POSITION_SCHEMA = "rank long, text_hash long, start long"

# Matches an incomplete UTF-8 character at either end of a byte string.
_PARTIAL_UTF8_CHARACTER = (
    r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


def mark_repeated_passages(
    docs: DataFrame, length: int = 100, copies_per_merge: int = 256, shards: int = 4
) -> DataFrame:
    """Mark every byte covered by a window of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Windows may overlap and are
    matched against the original input. Adds or replaces ``n_bytes``, ``n_removed``, ``spans`` (maximal removed
    ranges, as zero-based ``start`` and ``end``), ``kept_bytes`` and ``kept_text``, which also omits any
    character split by a span boundary.

    Null text is treated as empty, and null IDs sort last. Rows with the same ID but different text are ordered
    by text hash. Rows with the same ID and text count as one document and get the same result. Empty input gives
    empty output. ``copies_per_merge`` and ``shards`` (transforms per merge) only affect how work is partitioned.
    """
    if length < 2 * _GRAM_BYTES or copies_per_merge < 4:
        raise ValueError(
            f"Windows need at least {2 * _GRAM_BYTES} bytes, and merges at least 4 copies"
        )
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "found")
    spans_df = _find_repeated_spans(docs, length, copies_per_merge, shards).toDF(
        key_col, spans_col
    )
    joined = docs.join(spans_df, document_key() == F.col(key_col), "left")

    data = text_or_empty().cast("binary")
    spans = F.coalesce(spans_col, F.array())
    parts = _extract_outside_spans(data, spans)
    cleaned_text = _concat_parts(F.transform(parts, _trim_partial_characters))
    columns = {
        "n_bytes": F.length(data).cast("long"),
        "n_removed": F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ),
        "spans": spans,
        "kept_bytes": _concat_parts(parts).cast("binary"),
        "kept_text": F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(
            cleaned_text
        ),
    }
    return joined.withColumns(columns).drop(key_col, spans_col)


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove repeated passages from ``text``, preserving the input columns.

    Documents whose text is removed entirely are dropped. Null and empty texts are left unchanged.
    """
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    marked = mark_repeated_passages(docs.select("doc_id", "text", row_struct), length)
    remaining = marked.where(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))
    )
    return remaining.select(
        F.col("row").withField("text", F.col("kept_text")).alias("row")
    ).select("row.*")


def _extract_outside_spans(data: Column, spans: Column) -> Column:
    def extract_parts(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(data)))
        return F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )

    return let(data, extract_parts)


def _concat_parts(parts: Column) -> Column:
    return F.array_join(parts.cast("array<string>"), "")


def _trim_partial_characters(part: Column) -> Column:
    return F.encode(
        F.regexp_replace(F.decode(part, "ISO-8859-1"), _PARTIAL_UTF8_CHARACTER, ""),
        "ISO-8859-1",
    )


def _find_repeated_spans(
    docs: DataFrame, length: int, copies_per_merge: int, shards: int
) -> DataFrame:
    """Return the key and maximal repeated spans of each document that contains repeated windows."""
    with scratch_folder(docs.sparkSession) as scratch_dir:
        chunks, repeats = _split_into_chunks(docs, length), []
        while not repeats or not chunks.isEmpty():
            passages = _route_passages(
                chunks, length, copies_per_merge, bool(repeats), scratch_dir
            )
            merged = stored(_merge_passages(passages, length, shards), scratch_dir)
            repeats.append(merged.where(F.col("data").isNull()))
            chunks = merged.where(F.col("data").isNotNull()).drop("end")
        return stored(_merge_overlapping_spans(reduce(DataFrame.union, repeats)))


def _split_into_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, with each window in exactly one chunk."""

    def split_text(data: Column) -> Column:
        starts = F.when(
            F.length(data) >= length,
            F.sequence(F.lit(0), F.length(data) - length, F.lit(_WINDOWS_PER_CHUNK)),
        )
        return F.transform(
            starts,
            lambda start: F.substring(data, start + 1, _WINDOWS_PER_CHUNK + length - 1),
        )

    chunked = docs.select(
        document_key().alias("key"),
        let(text_or_empty().cast("binary"), split_text).alias("pieces"),
    )
    exploded = chunked.select(
        "key", F.posexplode_outer("pieces").alias("number", "data")
    ).dropna(subset="data")
    return exploded.select(
        "key.*",
        (F.col("number").cast("long") * _WINDOWS_PER_CHUNK).alias("start"),
        "data",
    )


def _route_passages(
    chunks: DataFrame,
    length: int,
    copies_per_merge: int,
    use_full_window: bool,
    scratch_dir: str,
) -> DataFrame:
    """Return candidate duplicate passages, each with its ``merge`` group and whether that group is ``salted``."""
    chunks = chunks.withColumn("piece", F.xxhash64("rank", "text_hash", "start"))

    def find_anchors(batches):
        for part in split_batches(batches, "data", _BATCH_BYTES):
            anchors, chunk_idx, windows = _extract_anchors(
                RaggedArray.from_binary(part["data"]), length, use_full_window
            )
            yield anchors.view(np.int64), part["piece"].take(chunk_idx), windows

    def extract_passages(batches):
        return (
            _extract_routed_passages(part, length)
            for part in split_batches(batches, "data", 8 * _BATCH_BYTES)
        )

    with scratch_folder(chunks.sparkSession) as anchor_dir:
        anchors = map_batches(
            chunks.select("piece", "data"),
            find_anchors,
            "anchor long, piece long, windows int",
        )
        routes = stored(
            _build_routes(stored(anchors, anchor_dir), copies_per_merge), scratch_dir
        )
    schema = f"merge long, salted boolean, {_POSITION_SCHEMA}, data binary"
    return map_batches(
        chunks.join(routes, "piece"), extract_passages, schema
    ).distinct()


def _find_anchor_starts(data: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Return the anchor start for the window at each byte offset, and the anchor length.

    The anchor is the half-window that starts with the window's smallest four-byte gram or, if that does not
    fit, the half-window that ends with it. This is the mod-minimizer of Groot Koerkamp and Pibiri (2024).
    """
    grams = (
        unaligned_view(data, "<u4")[: len(data) - _GRAM_BYTES + 1] * _GRAM_MULTIPLIER
    )
    minimizers = grams.astype(np.int64) << 31 | np.arange(len(grams))
    covered, width = 1, length - _GRAM_BYTES + 1
    while covered < width:
        step = min(covered, width - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    pos = minimizers.astype(np.int32) & (1 << 31) - 1
    half_width = np.int32(width // 2)
    return pos - half_width * (
        pos - np.arange(len(pos), dtype=np.int32) > half_width
    ), length - int(half_width)


def _extract_anchors(
    chunks: RaggedArray, length: int, use_full_window: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, chunk index and packed window range for each run of windows sharing an anchor."""
    if use_full_window:
        anchor_starts = np.arange(len(chunks.values) - length + 1)
        anchor_length = length
    else:
        anchor_starts, anchor_length = _find_anchor_starts(chunks.values, length)
    is_run_start = mark_run_starts(anchor_starts)
    is_run_start[chunks.starts] = True
    runs = run_offsets(is_run_start)
    chunk_idx = chunks.owner_at(runs[:-1])
    first = runs[:-1]
    end = np.minimum(runs[1:], chunks.offsets[chunk_idx + 1] - length + 1)
    chunk_idx, first, end = chunk_idx[first < end], first[first < end], end[first < end]
    hashes = window_hashes(chunks.values, anchor_starts[first], anchor_length)

    # In text like "aaaa..." the same anchor repeats at every byte. Two rows per run suffice to mark it non-unique.
    hash_runs = run_offsets(mark_run_starts(hashes, chunk_idx))
    rows_per_run = np.minimum(np.diff(hash_runs), 2)
    first_idx = np.repeat(hash_runs[:-1], rows_per_run)
    last_idx = np.repeat(hash_runs[1:] - 1, rows_per_run)
    chunk_starts = chunks.starts[chunk_idx[first_idx]]
    return (
        hashes[first_idx],
        chunk_idx[first_idx],
        (first[first_idx] - chunk_starts) << 16 | end[last_idx] - chunk_starts,
    )


def _build_routes(anchors: DataFrame, copies_per_merge: int) -> DataFrame:
    """Assign a merge group to each window range with a non-unique anchor, and return sorted routes per chunk."""
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("copies"), F.min("piece").alias("home")
    )
    # Round up to a power of two so a passage's anchors share a salt count even if their frequencies differ slightly.
    n_salts = F.pow(
        2, F.greatest(F.ceil(F.log2(F.col("copies") / copies_per_merge)), F.lit(0))
    ).cast("long")
    repeated_anchors = anchor_counts.where(F.col("copies") > 1).select(
        "anchor", "home", n_salts.alias("salts")
    )
    merge_key = F.xxhash64("home", "salts", F.pmod("piece", "salts"))
    route = F.struct(
        "windows", merge_key.alias("merge"), (F.col("salts") > 1).alias("salted")
    )
    routed = anchors.join(prepare_for_skew_join(repeated_anchors), "anchor")
    return routed.groupBy("piece").agg(
        F.sort_array(F.collect_set(route)).alias("routes")
    )


def _extract_routed_passages(chunks: pa.RecordBatch, length: int) -> tuple:
    """Combine adjacent window ranges routed to the same merge group, and extract their bytes."""
    data = RaggedArray.from_binary(chunks["data"])
    chunk_idx = chunks["routes"].value_parent_indices().to_numpy()
    windows, merge_keys, salted = chunks["routes"].flatten().flatten()
    first, end = np.divmod(windows.to_numpy(), 1 << 16)
    runs = run_offsets(
        mark_run_starts(chunk_idx, merge_keys.to_numpy()) | (first != np.roll(end, 1))
    )
    run_idx = runs[:-1]
    chunk_idx, first, sizes = (
        chunk_idx[run_idx],
        first[run_idx],
        end[runs[1:] - 1] - first[run_idx] + length - 1,
    )
    position = (
        chunks["rank"].take(chunk_idx),
        chunks["text_hash"].take(chunk_idx),
        chunks["start"].to_numpy()[chunk_idx] + first,
    )
    return (
        merge_keys.take(run_idx),
        salted.take(run_idx),
        *position,
        data.cut(data.starts[chunk_idx] + first, sizes).to_binary(),
    )


def _merge_passages(passages: DataFrame, length: int, shards: int) -> DataFrame:
    """Return repeated spans (null ``data``) and spans left unresolved by salted groups (with their ``data``)."""

    def find_repeats(batch: pa.RecordBatch):
        batch = batch.sort_by(
            [(name, "ascending") for name in ("rank", "text_hash", "start")]
        )
        data = RaggedArray.from_binary(batch["data"])

        def to_document_spans(first: np.ndarray, sizes: np.ndarray) -> tuple:
            row_idx = data.owner_at(first)
            start = batch["start"].to_numpy()[row_idx] + first - data.starts[row_idx]
            return (
                batch["rank"].take(row_idx),
                batch["text_hash"].take(row_idx),
                start,
                start + sizes,
            )

        repeated = bwt.mark_repeated_windows(data, length, shards)
        first, end = find_true_runs(repeated)
        yield *to_document_spans(first, end - first + length - 1), pa.nulls(len(first))

        salted = batch["salted"].to_numpy(zero_copy_only=False)
        unresolved = np.zeros(len(repeated), bool)
        unresolved[ranges(data.starts[salted], data.lengths[salted] - length + 1)] = (
            True
        )
        first, end = find_true_runs(unresolved & ~repeated)
        sizes = end - first + length - 1
        yield *to_document_spans(first, sizes), data.cut(first, sizes).to_binary()

    return map_groups(
        passages,
        "merge",
        "data",
        find_repeats,
        f"{_POSITION_SCHEMA}, end long, data binary",
        _BATCH_BYTES,
    )


def _merge_overlapping_spans(repeats: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    Starts and ends are sorted independently. A gap occurs wherever a start exceeds the previous end.
    """
    aggs = (F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end"))
    endpoints = repeats.groupBy("rank", "text_hash").agg(*aggs)
    adjacent_pairs = F.arrays_zip(
        F.slice("start", 2, F.size("start")).alias("start"), "end"
    )
    gaps = F.filter(adjacent_pairs, lambda pair: pair.start > pair.end)
    starts = F.concat(F.slice("start", 1, 1), gaps["start"])
    ends = F.concat(gaps["end"], F.slice("end", -1, 1))
    spans = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    return endpoints.select(
        F.struct("rank", "text_hash").alias("key"), spans.alias("spans")
    )
