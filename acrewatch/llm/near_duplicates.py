"""Near-duplicate detection using locality-sensitive hashing (LSH) of HyperMinHash sketches.

Documents with identical shingle sets become one *node*. Nodes whose sketches match in a band share a *bucket*.
Candidates from buckets are filtered by estimated similarity and verified against their full sets, in
two passes:

1. Every node is compared with the leader (lowest node id) of each of its buckets. This takes linear time,
   and merges even a group of near duplicates that makes up a third of the corpus.
2. Buckets that still span several components are split into blocks and compared one *tile* (block pair) at a
   time, so that no edge is missed. Members of a bucket's largest component need no comparison with each other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatch.llm import panels
from acrewatch.llm.arrays import RaggedArray, lengths_to_segment_ids
from acrewatch.llm.frames import (
    split_batches,
    document_key,
    map_batches,
    stored,
    text_or_empty,
    with_computed_columns,
)
from acrewatch.llm.hyperminhash import set_fingerprints, shingle_sets
from acrewatch.llm.panels import SimilarityConfig
from acrewatch.operators.graph import connected_components
from acrewatch.operators.joins import prepare_for_skew_join
from acrewatch.sources.workspace import scratch_folder

_BATCH_BYTES = 1 << 20


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on whitespace, with A-Z lowercased. A text with fewer words than a shingle produces one
    shingle; a null text or one without words produces none and matches nothing. ``component_id`` is the
    smallest id in the connected component, and the document with that id is marked ``kept``.

    A document with a null id is matched like any other, and is kept only if all ids in its component are null.
    Every duplicate row gets a result, and rows that share an id are matched only by their texts. Other
    columns are ignored. Empty input returns no rows.
    """
    with scratch_folder(docs.sparkSession) as scratch_dir:
        sketches = stored(_compute_sketches(docs, config), scratch_dir)
        nodes = stored(_build_nodes(sketches), scratch_dir)
        components = _find_components(docs, nodes, config, scratch_dir)

        node_roots = nodes.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        node_roots = stored(
            node_roots.select("fingerprint", "root", "doc_id"), scratch_dir
        )
        min_doc_ids = node_roots.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        labels = node_roots.join(prepare_for_skew_join(min_doc_ids), "root").select(
            "fingerprint", "component_id"
        )
        component_id = F.coalesce("component_id", "doc_id")
        result_cols = component_id.alias("component_id"), F.col("doc_id").eqNullSafe(
            component_id
        ).alias("kept")
        return stored(
            sketches.join(labels, "fingerprint", "left").select(
                "doc_id", "key", "n_shingles", *result_cols
            )
        )


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicate_groups`, deduplicated by key, with the input columns."""
    kept_keys = near_duplicate_groups(docs, config).where("kept").select("key")
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(kept_keys, "key", "left_semi")
        .select("row.*")
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts):
        sets = shingle_sets(texts, config.shingle_words)
        digests = set_fingerprints(sets), config.sketch.registers(sets)
        return sets.lengths, *(
            RaggedArray.from_rows(digest).to_binary() for digest in digests
        )

    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), document_key().alias("key"), "text"
    )
    schema = "n_shingles long, fingerprint binary, registers binary"
    return with_computed_columns(
        keyed_docs, text_or_empty(), sketch_batch, schema, _BATCH_BYTES
    ).drop("text")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, represented by the document with the smallest key."""
    representative = F.min(F.struct("key", "doc_id", "n_shingles", "registers")).alias(
        "first"
    )
    distinct_sets = (
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(representative)
    )
    return distinct_sets.select(
        F.monotonically_increasing_id().alias("node"), "fingerprint", "first.*"
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return each matched ``node`` with the ``root`` of its connected component."""
    members = stored(_find_candidate_buckets(nodes, config, scratch_dir), scratch_dir)
    candidates = stored(
        nodes.join(members, "node", "left_semi").drop("fingerprint", "doc_id"),
        scratch_dir,
    )
    keyed_docs = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    texts = stored(
        keyed_docs.join(candidates, "key").select("node", "text").distinct(),
        scratch_dir,
    )
    sketches = candidates.select("node", "n_shingles", "registers")

    def find_edges(panel_members: DataFrame) -> DataFrame:
        return stored(
            panels.verify_candidate_pairs(
                stored(panel_members, scratch_dir), texts, config
            ),
            scratch_dir,
        )

    pairs = (
        members.where(F.col("node") != F.col("leader"))
        .select("node", "leader")
        .distinct()
    )
    pairs = pairs.join(sketches, "node").join(
        sketches.toDF("leader", "leader_shingles", "leader_registers"), "leader"
    )
    components = connected_components(
        find_edges(panels.build_leader_panels(pairs, config)), scratch_dir
    )

    # Buckets with two members are fully resolved by the first pass.
    sketches = sketches.join(components, "node", "left").withColumn(
        "component", F.coalesce("root", "node")
    )
    members = members.where(F.col("members") > 2).join(sketches, "node")
    members = stored(
        members.select("band", "node", "component", "n_shingles"), scratch_dir
    )
    buckets = stored(_find_unresolved_buckets(members, config), scratch_dir)
    oversized_buckets = buckets.where(F.col("outer_blocks") > config.crowded_blocks)
    if not oversized_buckets.isEmpty():
        members = stored(
            _prune_unmatchable_members(
                members, oversized_buckets, texts, config, scratch_dir
            ),
            scratch_dir,
        )
        buckets = stored(_find_unresolved_buckets(members, config), scratch_dir)
    tiles = _assign_tiles(
        members.join(buckets, "band").join(
            candidates.select("node", "registers"), "node"
        )
    )
    edges = find_edges(panels.build_tile_panels(tiles, config))
    return (
        components
        if edges.isEmpty()
        else connected_components(components.union(edges), scratch_dir)
    )


def _find_candidate_buckets(
    nodes: DataFrame, config: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return each ``node`` of a shared ``band`` key, with the bucket's size (``members``) and ``leader``."""

    def compute_band_keys(registers):
        return (
            RaggedArray.from_rows(
                config.sketch.band_keys(config.registers(registers))
            ).to_lists(),
        )

    # Skip sets so small that even one extra shingle would put the similarity below the threshold.
    eligible_nodes = nodes.where(
        100 * F.col("n_shingles") >= config.percent * (F.col("n_shingles") + 1)
    )
    banded = with_computed_columns(
        eligible_nodes,
        F.col("registers"),
        compute_band_keys,
        "bands array<long>",
        _BATCH_BYTES,
    )
    bands = stored(banded.select("node", F.explode("bands").alias("band")), scratch_dir)
    buckets = bands.groupBy("band").agg(
        F.count("*").alias("members"), F.min("node").alias("leader")
    )
    return bands.join(
        prepare_for_skew_join(buckets.where(F.col("members") > 1)), "band"
    )


def _find_unresolved_buckets(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return multi-component buckets, with the ``largest`` component and block counts for it and for the rest."""
    weight = F.sum(F.col("n_shingles") + panels.DOCUMENT_WEIGHT).alias("weight")
    component_weights = members.groupBy("band", "component").agg(weight)
    buckets = component_weights.groupBy("band").agg(
        F.max_by("component", "weight").alias("largest"),
        F.ceil(F.max("weight") / config.block_weight).alias("inner_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / config.block_weight).alias(
            "outer_blocks"
        ),
    )
    return buckets.where(F.col("outer_blocks") > 0)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to its block's tiles: one per block pair, except pairs within the largest component."""
    n_inner = F.col("inner_blocks")
    n_outer = F.col("outer_blocks")
    node_hash = F.xxhash64("node")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    replicated = members.withColumn("block", block).withColumn(
        "partner", F.explode(partner_blocks)
    )
    tile = F.xxhash64(
        "band", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return replicated.select(
        tile.alias("tile"),
        "band",
        "block",
        "component",
        "node",
        "n_shingles",
        "registers",
    )


def _prune_unmatchable_members(
    members: DataFrame,
    oversized_buckets: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    scratch_dir: str,
) -> DataFrame:
    """Drop members that cannot match from oversized buckets, which boilerplate can grow to millions of rows.

    A match requires the threshold percentage of a set's shingles to occur in another component of those buckets.
    Counting shared shingles is linear, whereas comparing tiles would be quadratic.
    """

    def explode_shingles(batches):
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            sets = shingle_sets(batch["text"], config.shingle_words)
            row_indices = lengths_to_segment_ids(sets.lengths)
            yield sets.values.view(np.int64), batch["node"].take(row_indices), batch[
                "component"
            ].take(row_indices)

    oversized_members, other_members = (
        members.join(oversized_buckets, "band", how)
        for how in ("left_semi", "left_anti")
    )
    candidates = (
        oversized_members.select("node", "component").distinct().join(texts, "node")
    )
    shingles = stored(
        map_batches(
            candidates, explode_shingles, "shingle long, node long, component long"
        ),
        scratch_dir,
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_counts = (
        shingles.join(
            prepare_for_skew_join(shingle_flags.where("is_shared")), "shingle"
        )
        .groupBy("node")
        .count()
    )
    matchable = oversized_members.join(shared_counts, "node").where(
        100 * F.col("count") >= config.percent * F.col("n_shingles")
    )
    return other_members.unionByName(matchable.drop("count"))
