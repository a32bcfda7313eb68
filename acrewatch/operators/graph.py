"""Iterative graph algorithms, checkpointed to shared storage so that losing an executor costs one iteration."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatch.operators.joins import prepare_for_skew_join
from acrewatch.sources.workspace import materialize, scratch_folder, step_folder


def connected_components(
    pairs_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Map each ``node`` of an edge list to its ``root``, the minimum node in its connected component.

    Roots and isolated nodes are omitted. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), so the number of iterations for a chain
    is logarithmic in its length. Minima are aggregated and joined back rather than computed over a window,
    because one component may hold most of the nodes. The result is stored under ``output_dir``, if given.
    """
    a, b = (F.col(name) for name in pairs_df.columns)
    edges_df = (
        pairs_df.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    with scratch_folder(pairs_df.sparkSession) as scratch_dir:
        edges_df = materialize(edges_df, scratch_dir)
        while not _are_stars(edges_df):
            edges_df = materialize(_small_star(_large_star(edges_df)), scratch_dir)
        return materialize(edges_df, output_dir)


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its minimum neighbour, if that is smaller still."""
    minima_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return edges_df.join(prepare_for_skew_join(minima_df), "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(_min_neighbours(edges_df), "node")
    return joined_df.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _are_stars(edges_df: DataFrame) -> bool:
    """Check whether every node that points to a root appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("end", "id")
    )
    not_converged = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("id")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def propagate_means(
    nodes_df: DataFrame, edges_df: DataFrame, layer_cols: Sequence[str]
) -> DataFrame:
    """Impute missing values of node members by propagating known values breadth-first, one edge per hop.

    ``nodes_df`` has, per ``node`` and layer, the mean ``value`` of its ``known`` members and a count of
    its ``unknown`` ones. ``edges_df`` pairs ``node`` and ``source`` in both directions. Unknown members
    take the mean over all adjacent members that had a value before the current hop. Returns ``node``,
    ``layer_cols``, ``value`` and ``hops`` for the nodes reached. Layers are processed independently.
    """
    keys = ["node", *layer_cols]
    spark = nodes_df.sparkSession
    output_dir = step_folder(spark)
    with scratch_folder(spark) as scratch_dir:
        pending_df = materialize(
            nodes_df.where("unknown > 0")
            .select(*keys, "unknown")
            .join(edges_df, "node"),
            scratch_dir,
        )
        frontier_df = nodes_df.where("known > 0").select(*keys, "known", "value")
        for hops in itertools.count(1):
            messages_df = pending_df.join(
                frontier_df.withColumnRenamed("node", "source"), ["source", *layer_cols]
            )
            weighted_mean = F.sum(F.col("value") * F.col("known")) / F.sum("known")
            means_df = messages_df.groupBy(
                *keys, F.col("unknown").alias("members")
            ).agg(weighted_mean.alias("value"))
            reached_df = materialize(
                means_df.withColumn("hops", F.lit(hops)), output_dir
            )
            if reached_df.isEmpty():
                break
            pending_df = materialize(
                pending_df.join(reached_df, keys, "left_anti"), scratch_dir
            )
            frontier_df = reached_df.select(
                *keys, F.col("members").alias("known"), "value"
            )
    return (
        spark.read.schema(reached_df.schema)
        .parquet(output_dir, recursiveFileLookup=True)
        .drop("members")
    )
