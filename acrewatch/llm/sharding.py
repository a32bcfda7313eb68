"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Shard boundaries are computed before any text is shuffled. Each pass counts the exact bytes and rows between
probe keys across all partitions, and adds finer probes wherever a boundary still misses its target. Rows are
then shuffled once. A shard too large for one task is split into several partitions by additional boundaries.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acrewatch.llm.arrays import distinct, lengths_to_offsets
from acrewatch.llm.frames import unique_column_name, stored, text_or_empty
from acrewatch.sources.workspace import scratch_folder

ROW_OVERHEAD = 16
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_ID_MASK = (1 << 24) - 1
_PROBES_PER_PASS = 1 << 11


class _Histogram(NamedTuple):
    """Sorted, disjoint buckets covering all keys, with each bucket's min key, max key, byte size and row count."""

    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    rows: np.ndarray


class _RangeBounds(NamedTuple):
    """Range partition boundaries, with ``parts`` partitions per shard.

    ``splitters`` holds the first key of each partition after the first, omitting trailing empty partitions.
    ``uncut`` lists the duplicate keys whose rows would have to be split for a boundary to meet its target.
    """

    parts: int
    splitters: np.ndarray
    rows_before: np.ndarray
    uncut: list[int]


def shuffle_key() -> Column:
    """Return a sort key that orders the corpus pseudorandomly while keeping identical texts adjacent."""
    text_hash_bits = F.xxhash64(text_or_empty()).bitwiseAND(~_ID_MASK)
    return text_hash_bits.bitwiseOR(F.xxhash64("doc_id").bitwiseAND(_ID_MASK))


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    tolerance: float = 0.002,
    part_bytes: int = 256 << 20,
) -> DataFrame:
    """Range-partition documents into equal-sized shards by an integer ``key`` (default :func:`shuffle_key`).

    Adds or replaces ``size`` (the text's UTF-8 byte length, 0 for null, plus 16), the zero-based ``shard``, and
    ``slot``, the zero-based row number within the shard in key order. Each boundary is within ``tolerance``
    (a fraction of the shard size) of its ideal offset, or as close as the rows allow. A group of identical
    texts is therefore split across shards if balance requires it.

    Duplicate rows are split in the same way, but rows that share an explicit ``key`` stay in one shard. Null keys
    sort last. Shards may be empty if rows are few or very large. Empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    key_col, location_col, part_col = (
        unique_column_name(docs, base_name) for base_name in ("key", "place", "part")
    )
    keyed = docs.withColumn(
        key_col,
        shuffle_key() if key is None else F.coalesce(key.cast("long"), F.lit(_HIGHEST)),
    )
    size = F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD
    bounds = _find_range_bounds(
        keyed.select(key_col, size), shards, tolerance, part_bytes
    )
    if key is None and bounds.uncut:
        # Duplicate rows are indistinguishable, so salt their keys and materialize the result.
        is_skewed = F.col(key_col).isin(bounds.uncut)
        salt = F.xxhash64(F.monotonically_increasing_id())
        salted = keyed.where(is_skewed).withColumn(
            key_col, F.col(key_col).bitwiseXOR(salt.bitwiseAND(_ID_MASK))
        )
        keyed = keyed.where(~is_skewed).union(stored(salted))
        bounds = _find_range_bounds(
            keyed.select(key_col, size), shards, tolerance, part_bytes
        )
    parts_per_shard, splitters, rows_before, _ = bounds

    # A partition's first slot is the number of rows in the preceding partitions of the same shard.
    first_slots = rows_before - np.repeat(
        rows_before[::parts_per_shard], parts_per_shard
    )
    bounds_bc = docs.sparkSession.sparkContext.broadcast((splitters, first_slots))

    @F.arrow_udf("part int, first_slot long")
    def find_partition(keys: pa.Array) -> pa.Array:
        part_ids = np.searchsorted(bounds_bc.value[0], keys.to_numpy(), "right").astype(
            np.int32
        )
        return pa.StructArray.from_arrays(
            [part_ids, bounds_bc.value[1][part_ids]], ["part", "first_slot"]
        )

    assigned = keyed.withColumn(location_col, find_partition(key_col)).withColumn(
        part_col, F.col(location_col).part
    )
    slot = (
        F.col(location_col).first_slot
        + F.row_number().over(
            Window.partitionBy(part_col).orderBy(key_col, "doc_id", "text")
        )
        - 1
    )
    columns = {
        "size": size,
        "shard": (F.col(part_col) / parts_per_shard).cast("int"),
        "slot": slot,
    }
    return (
        assigned.repartitionById(shards * parts_per_shard, part_col)
        .withColumns(columns)
        .drop(key_col, location_col, part_col)
    )


def write_shards(sharded: DataFrame, out_dir: str) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by ``shard``, and read it back."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        out_dir
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(out_dir)


def _find_range_bounds(
    keys_and_sizes: DataFrame, shards: int, tolerance: float, part_bytes: int
) -> _RangeBounds:
    with scratch_folder(keys_and_sizes.sparkSession) as scratch_dir:
        weights = stored(keys_and_sizes.toDF("key", "size"), scratch_dir)
        histogram = _build_histogram(weights, np.array([_LOWEST]), np.array([_HIGHEST]))
        if not (total_bytes := int(histogram.size.sum())):
            return _RangeBounds(1, histogram.low, np.zeros(shards, np.int64), [])
        parts_per_shard = math.ceil(total_bytes / shards / part_bytes)
        part_ids = np.arange(1, shards * parts_per_shard)
        targets = total_bytes * (part_ids / (shards * parts_per_shard))
        # Boundaries within a shard only limit task size, so they get a looser tolerance.
        max_error = (
            total_bytes
            / shards
            * np.where(
                part_ids % parts_per_shard == 0, tolerance, 0.25 / parts_per_shard
            )
        )
        while True:
            offsets = lengths_to_offsets(histogram.size)
            bucket_idx = np.searchsorted(offsets, targets, "right") - 1
            split_idx = bucket_idx + (
                offsets[bucket_idx + 1] - targets < targets - offsets[bucket_idx]
            )
            off_target = bucket_idx[np.abs(offsets[split_idx] - targets) > max_error]
            # The loop terminates: each pass narrows the refined buckets, and single-key buckets are never refined.
            if not len(
                coarse_buckets := off_target[
                    histogram.low[off_target] < histogram.high[off_target]
                ]
            ):
                break
            histogram = _refine_histogram(
                weights, histogram, *np.unique(coarse_buckets, return_counts=True)
            )
    splitters = histogram.low[split_idx[split_idx < len(histogram.low)]]
    skewed_keys = histogram.low[off_target[histogram.rows[off_target] > 1]]
    return _RangeBounds(
        parts_per_shard,
        splitters,
        lengths_to_offsets(histogram.rows)[np.append(0, split_idx)],
        distinct(skewed_keys).tolist(),
    )


def _refine_histogram(
    weights: DataFrame,
    histogram: _Histogram,
    coarse_buckets: np.ndarray,
    boundary_counts: np.ndarray,
) -> _Histogram:
    """Subdivide ``coarse_buckets``, allocating probes in proportion to the number of boundaries in each."""
    probe_counts = boundary_counts * max(4, _PROBES_PER_PASS // boundary_counts.sum())
    buckets = zip(
        histogram.low[coarse_buckets].tolist(),
        histogram.high[coarse_buckets].tolist(),
        probe_counts.tolist(),
    )
    probes = [
        low + (high - low + 1) * step // count
        for low, high, count in buckets
        for step in range(count)
    ]
    probes = distinct(np.array(probes))
    refined = _build_histogram(
        weights,
        probes,
        histogram.high[np.searchsorted(histogram.low, probes, "right") - 1],
    )
    merged = np.hstack(
        [np.delete(np.stack(histogram), coarse_buckets, axis=1), np.stack(refined)]
    )
    return _Histogram(*merged[:, np.argsort(merged[0])])


def _build_histogram(
    weights: DataFrame, probes: np.ndarray, upper_bounds: np.ndarray
) -> _Histogram:
    """Aggregate keys from each probe to the next, up to its upper bound. Collects at most one row per probe."""
    probes_bc = weights.sparkSession.sparkContext.broadcast((probes, upper_bounds))

    @F.arrow_udf("long")
    def find_bucket(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy()
        probe_idx = np.searchsorted(probes_bc.value[0], keys, "right") - 1
        return pa.array(
            probe_idx, mask=(probe_idx < 0) | (keys > probes_bc.value[1][probe_idx])
        )

    aggs = F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    bucket_stats = (
        weights.withColumn("probe", find_bucket("key")).groupBy("probe").agg(*aggs)
    )
    bucket_stats = (
        bucket_stats.toDF("probe", *_Histogram._fields)
        .toArrow()
        .drop_null()
        .sort_by("low")
    )
    probes_bc.unpersist()
    return _Histogram(*(bucket_stats[name].to_numpy() for name in _Histogram._fields))
