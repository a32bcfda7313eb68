"""Deterministic fixed-size sampling, independent of partitioning and row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acrewatch.operators.joins import broadcast_if_small
from acrewatch.sources.workspace import materialize, materialized


def sample_per_group(
    df: DataFrame, keys: Sequence[str], bucket: Column, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per group, or all rows of a smaller group, and add the group's ``population``.

    Sampling is uniform over rows, including duplicates. Row positions are sampled within each group, ordered
    by ``bucket`` and then by column values. Bucket counts identify the buckets containing those positions, so
    only their rows are shuffled. Aim for a few thousand buckets per group.
    """
    bucketed = df.withColumn("_lot", bucket)
    bucket_key = [*keys, "_lot"]
    with materialized(bucketed.groupBy(*bucket_key).count()) as bucket_counts:
        positions = materialize(
            _sample_positions(bucket_counts, keys, sample_size, seed)
        )
    sampled_buckets = positions.groupBy(*bucket_key, "population").agg(
        F.collect_list("place").alias("_places")
    )
    candidates = bucketed.join(
        broadcast_if_small(positions.select(*bucket_key), positions.count()),
        bucket_key,
        "left_semi",
    )

    row_counts = (
        candidates.groupBy(*bucketed.columns)
        .agg(F.count("*").alias("_copies"))
        .join(sampled_buckets, bucket_key)
    )
    ranked = row_counts.withColumn(
        "_end",
        F.sum("_copies").over(Window.partitionBy(*bucket_key).orderBy(*df.columns)),
    )
    matched_positions = F.filter(
        "_places",
        lambda pos: pos.between(F.col("_end") - F.col("_copies"), F.col("_end") - 1),
    )
    return ranked.withColumn("_place", F.explode(matched_positions)).select(
        *df.columns, "population"
    )


def _sample_positions(
    bucket_counts: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample row positions per group and return each one's bucket and offset (``place``) within that bucket."""
    population = F.col("population")
    # Oversample so that a larger population yields enough distinct positions with overwhelming probability.
    num_draws = 4 * sample_size + 64

    def hash_index(index: Column) -> Column:
        return F.xxhash64(F.lit(seed), *keys, index)

    hashed_positions = F.transform(
        F.sequence(F.lit(0), population - 1),
        lambda i: F.struct(hash_index(i), i.alias("place")),
    )
    draws = F.transform(
        F.sequence(F.lit(1), F.lit(num_draws)),
        lambda i: F.pmod(hash_index(i), population),
    )
    positions = F.when(
        population <= num_draws, F.sort_array(hashed_positions)["place"]
    ).otherwise(F.array_distinct(draws))
    group_sizes = bucket_counts.groupBy(*keys).agg(F.sum("count").alias("population"))
    sampled = group_sizes.withColumn(
        "at", F.explode_outer(F.slice(positions, 1, sample_size))
    )

    offsets = bucket_counts.withColumn(
        "at",
        F.sum("count").over(Window.partitionBy(*keys).orderBy("_lot")) - F.col("count"),
    )
    window = Window.partitionBy(*keys).orderBy("at", F.isnull("_lot"))
    bucket = F.last(
        F.when(F.isnotnull("_lot"), F.struct("_lot", "at")), ignorenulls=True
    ).over(window)
    assigned = (
        offsets.unionByName(sampled, allowMissingColumns=True)
        .withColumn("holder", bucket)
        .where(F.isnull("_lot"))
    )
    return assigned.select(
        *keys,
        "holder._lot",
        "population",
        (F.col("at") - F.col("holder.at")).alias("place"),
    )
