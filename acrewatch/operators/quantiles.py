"""Exact quantiles per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acrewatch.operators.joins import broadcast_if_small
from acrewatch.sources.workspace import materialize, scratch_folder

# Maximum group size for Spark's built-in exact percentile, which buffers a group's values in one task.
IN_MEMORY_ROWS = 200_000

_BINS = 2048


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the count ``n`` of finite values and the named, interpolated quantiles per group of non-null keys."""
    keys = list(keys)
    with scratch_folder(df.sparkSession) as scratch_dir:
        values = materialize(
            df.select(*keys, F.col(column).alias("value")), scratch_dir
        )
        agg_exprs = [
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        ]
        large_groups = (
            values.groupBy(*keys).agg(*agg_exprs).where(F.col("n") > IN_MEMORY_ROWS)
        )
        if not (large_group_count := large_groups.count()):
            return materialize(_quantiles_in_memory(values, keys, quantiles))
        large_groups = materialize(large_groups, scratch_dir)
        small_group_values = values.join(
            broadcast_if_small(large_groups, large_group_count), keys, "left_anti"
        )
        large_group_quantiles = _quantiles_by_histogram(
            values, large_groups, keys, quantiles, scratch_dir
        )
        return materialize(
            _quantiles_in_memory(small_group_values, keys, quantiles).unionByName(
                large_group_quantiles
            )
        )


def _quantiles_in_memory(
    values: DataFrame, keys: list[str], quantiles: Mapping[str, float]
) -> DataFrame:
    percentiles = F.percentile("value", list(quantiles.values()))
    quantile_cols = (
        percentiles[index].alias(name) for index, name in enumerate(quantiles)
    )
    return values.groupBy(*keys).agg(F.count("*").alias("n"), *quantile_cols)


def _quantiles_by_histogram(
    values: DataFrame,
    groups: DataFrame,
    keys: list[str],
    quantiles: Mapping[str, float],
    scratch_dir: str,
) -> DataFrame:
    """Compute quantiles by iterative histogram refinement, without sorting the values.

    Each target rank tracks a value range known to contain it. Every pass bins the values in that range and
    narrows it to the bin containing the rank, until a single value remains. Only bin counts are shuffled.
    """
    value, low, high, rank = map(F.col, ("value", "low", "high", "rank"))
    positions = {
        name: (F.col("n") - 1) * probability for name, probability in quantiles.items()
    }
    ranks = F.array_distinct(
        F.array(
            *(round_fn(p) for p in positions.values() for round_fn in (F.floor, F.ceil))
        )
    )
    ranges = groups.withColumn("rank", F.explode(ranks)).withColumn("below", F.lit(0))
    rank_key = [*keys, "n", "rank"]

    while not ranges.where(low < high).isEmpty():
        in_range = values.join(broadcast_if_small(ranges, ranges.count()), keys).where(
            value.between(low, high)
        )
        bin_index = F.floor(F.try_divide(value - low, high - low) * _BINS).alias("bin")
        bins = in_range.groupBy(*rank_key, "below", bin_index).agg(
            F.count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        cumulative_count = F.col("below") + F.sum("size").over(
            Window.partitionBy(*rank_key).orderBy("bin")
        )
        bin_offsets = bins.withColumn("below", cumulative_count - F.col("size"))
        contains_rank = (rank >= F.col("below")) & (
            rank < F.col("below") + F.col("size")
        )
        ranges = materialize(
            bin_offsets.where(contains_rank).drop("bin", "size"), scratch_dir
        )

    quantile_cols = []
    for name, position in positions.items():
        lower, upper = (
            F.max(F.when(rank == round_fn(position), low))
            for round_fn in (F.floor, F.ceil)
        )
        quantile_cols.append(
            (lower + (upper - lower) * (position - F.floor(position))).alias(name)
        )
    return ranges.groupBy(*keys, "n").agg(*quantile_cols)
