"""Verification of near-duplicate candidates without emitting every pair.

Sketches are used to build *panels*: size-bounded groups of documents, some of which are estimated to be similar.
All full shingle sets in a panel are then intersected at once, and only a spanning forest of the matches is emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatch.llm.arrays import (
    RaggedArray,
    mark_run_starts,
    numbered,
    lengths_to_segment_ids,
    slice_by_weight,
    ranges,
    run_offsets,
)
from acrewatch.llm.frames import map_batches, map_groups, generate_unique_ids
from acrewatch.llm.hyperminhash import HyperMinHash, shingle_sets

# Fixed overhead added to each document's shingle count, so block weight bounds both document count and text size.
DOCUMENT_WEIGHT = 1000
_BATCH_BYTES = 1 << 20
_SHINGLES_PER_MATMUL = 4096
_PAIRS_PER_STEP = 1 << 14
_PANEL_MEMBER_SCHEMA = "panel long, node long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and partitioning settings for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. A lower threshold needs a ``sketch`` with more bands or fewer rows. ``block_weight`` bounds the
    documents that one task compares at a time, and buckets of more than ``crowded_blocks`` blocks are pruned first;
    neither setting changes the result.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch: HyperMinHash = HyperMinHash()
    block_weight: int = 300_000
    crowded_blocks: int = 8

    def registers(self, column: pa.Array) -> np.ndarray:
        return RaggedArray.from_binary(column, "<u2").values.reshape(
            -1, self.sketch.buckets
        )

    def is_plausible(
        self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the sketch pairs that qualify for exact verification."""
        sizes_compatible = 100 * np.minimum(
            size_a, size_b
        ) >= self.percent * np.maximum(size_a, size_b)
        estimate = self.sketch.similarity(a, b, size_a, size_b)
        return sizes_compatible & (
            estimate >= self.sketch.lowest_estimate(self.percent / 100)
        )


def build_leader_panels(pairs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build panels that each contain a ``leader`` and a block of nodes with sketches similar to its own."""

    def assign_panels(batches):
        id_generator = generate_unique_ids()
        for batch in batches:
            sketches = config.registers(batch["registers"]), config.registers(
                batch["leader_registers"]
            )
            sizes = batch["n_shingles"].to_numpy(), batch["leader_shingles"].to_numpy()
            is_candidate = config.is_plausible(*sketches, *sizes)
            nodes = batch["node"].to_numpy()[is_candidate]
            leaders = batch["leader"].to_numpy()[is_candidate]
            is_start = mark_run_starts(leaders)
            is_start[
                [
                    block.start
                    for block in slice_by_weight(
                        sizes[0][is_candidate] + DOCUMENT_WEIGHT, config.block_weight
                    )
                ]
            ] = True
            panel_ids = np.fromiter(id_generator, np.int64, is_start.sum())
            yield np.append(panel_ids, panel_ids[np.cumsum(is_start) - 1]), np.append(
                leaders[is_start], nodes
            )

    # Order the nodes differently for each leader, so that the panels of a large group overlap.
    return map_batches(
        pairs.sortWithinPartitions("leader", F.xxhash64("leader", "node")),
        assign_panels,
        _PANEL_MEMBER_SCHEMA,
    )


def build_tile_panels(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build one panel per ``tile`` from the members that have a candidate match in another component.

    In a tile with two blocks, only cross-block pairs are compared. A pair that shares several bands is
    considered only in the first, to avoid verifying it repeatedly.
    """

    def assign_panels(batch: pa.RecordBatch):
        tile, band, block, component, node, size = (
            batch[name].to_numpy()
            for name in ("tile", "band", "block", "component", "node", "n_shingles")
        )
        registers = config.registers(batch["registers"])
        band_keys = config.sketch.band_keys(registers)
        in_panel = np.zeros(len(batch), bool)
        offsets = run_offsets(mark_run_starts(tile))
        is_single_block = np.minimum.reduceat(
            block, offsets[:-1]
        ) == np.maximum.reduceat(block, offsets[:-1])
        is_single_block = np.repeat(is_single_block, np.diff(offsets))
        for a, b in _iter_segment_pairs(offsets):
            should_compare = (component[a] != component[b]) & (
                is_single_block[a] | (block[a] != block[b])
            )
            a, b = a[should_compare], b[should_compare]
            is_first_shared_band = (
                band_keys[a, (band_keys[a] == band_keys[b]).argmax(axis=1)] == band[a]
            )
            a = a[is_first_shared_band]
            b = b[is_first_shared_band]
            is_candidate = config.is_plausible(
                registers[a], registers[b], size[a], size[b]
            )
            in_panel[a[is_candidate]] = in_panel[b[is_candidate]] = True
        yield tile[in_panel], node[in_panel]

    return map_groups(
        tiles, "tile", "registers", assign_panels, _PANEL_MEMBER_SCHEMA, _BATCH_BYTES
    )


def _iter_segment_pairs(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of row indices within each segment, in chunks of bounded size."""
    rows = np.arange(offsets[-1])
    pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - rows - 1
    for chunk in slice_by_weight(pair_counts, _PAIRS_PER_STEP):
        yield np.repeat(rows[chunk], pair_counts[chunk]), ranges(
            rows[chunk] + 1, pair_counts[chunk]
        )


def verify_candidate_pairs(
    panel_members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each panel's members by exact Jaccard similarity and return a spanning forest of the matches."""

    def verify_batch(batch: pa.RecordBatch):
        # Edges point to the lowest node id, so each node has at most one lower neighbour per panel.
        batch = batch.sort_by([("panel", "ascending"), ("node", "ascending")])
        sets = shingle_sets(batch["text"], config.shingle_words)
        nodes = batch["node"].to_numpy()
        roots = np.empty(len(nodes), np.int64)
        sizes = sets.lengths
        for start, end in pairwise(
            run_offsets(mark_run_starts(batch["panel"].to_numpy()))
        ):
            member_sizes = sizes[start:end]
            overlap = _intersection_sizes(
                sets.values[sets.offsets[start] : sets.offsets[end]], member_sizes
            )
            roots[start:end] = start + _label_components(
                100 * overlap
                >= config.percent * (member_sizes + member_sizes[:, None] - overlap)
            )
        is_non_root = nodes != nodes[roots]
        yield nodes[is_non_root], nodes[roots][is_non_root]

    return map_groups(
        panel_members.join(texts, "node"),
        "panel",
        "text",
        verify_batch,
        "node long, other long",
        _BATCH_BYTES,
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes of concatenated sets as their incidence matrix times its transpose."""
    shingle_ids, _ = numbered(shingles)
    is_shared = np.bincount(shingle_ids) > 1
    shared_indices = np.flatnonzero(is_shared[shingle_ids])
    rows = lengths_to_segment_ids(sizes)[shared_indices]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_indices]]
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, _SHINGLES_PER_MATMUL):
        incidence = np.zeros(
            (len(sizes), min(_SHINGLES_PER_MATMUL, n_shared - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _SHINGLES_PER_MATMUL)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlap, sizes)
    return overlap


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while (
        (new_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1)) < labels
    ).any():
        labels = new_labels[new_labels]
    return labels
