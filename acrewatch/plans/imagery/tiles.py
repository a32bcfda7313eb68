"""Approximate statistics for every imagery tile, at a cost per tile and year independent of its pixel count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.labels import ALL
from acrewatch.operators.sampling import sample_per_group
from acrewatch.plans.observations import clear_pixels
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.inputs import read_input
from acrewatch.sources.store import Store

ALL_YEARS = 0

# The relative rank error of percentile_approx is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 500

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# For sampling, each scene's pixels are hashed by position into this many buckets.
_SAMPLE_BUCKETS = 64


def approx_ndvi_percentiles(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate yearly NDVI p10, p50 and p90 per tile and across all tiles, with at most 0.2% rank error."""
    pixels = clear_pixels(read_input(spark, data_dir, "optical_pixels"), study)
    quantiles = F.percentile_approx("ndvi", [0.1, 0.5, 0.9], _RANK_ACCURACY)
    summary = pixels.groupingSets([["tile", "year"], ["year"]], "tile", "year").agg(
        F.count("*").alias("pixels"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])),
    )
    return summary.fillna({"tile": ALL})


def approx_clear_coverage(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate distinct clear-sky positions and pixel-days by tile, by year, by both and overall.

    Each pixel is added to one HyperLogLog sketch per metric, and the totals come from merging the sketches.
    """
    key_hashes = {
        "positions": F.xxhash64("lon", "lat"),
        "pixel_days": F.xxhash64("lon", "lat", "date"),
    }
    sketches = (
        clear_pixels(read_input(spark, data_dir, "optical_pixels"), study)
        .groupBy("tile", "year")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(value, _REGISTER_BITS).alias(name)
                for name, value in key_hashes.items()
            ),
        )
    )
    totals = sketches.cube("tile", "year").agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in key_hashes
        ),
    )
    return totals.fillna({"tile": ALL, "year": ALL_YEARS})


def sampled_tile_ndvi(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Write a fixed-size random sample of clear pixels per tile and year, and return its summary statistics.

    The sample depends only on the seed and row values, not on file layout, partitioning or task retries.
    """
    raw = read_input(spark, data_dir, "optical_pixels")
    group_cols = ["tile", "year"]
    pixels = clear_pixels(raw, study).select(*raw.columns, "year", "ndvi")
    bucket = F.xxhash64("scene_id", F.pmod(F.xxhash64("lon", "lat"), _SAMPLE_BUCKETS))
    sample = Store(spark, out_dir).write(
        "pixel_sample", sample_per_group(pixels, group_cols, bucket, size, seed)
    )
    return sample.groupBy(*group_cols, F.col("population").alias("pixels")).agg(
        F.count("*").alias("sample_size"), F.avg("ndvi").alias("sample_ndvi")
    )
