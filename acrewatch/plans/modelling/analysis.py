"""Correlations and trend lines between yield and annual peak features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.agronomy import fusion_index
from acrewatch.models.presets import PEAK, YIELD, YieldModel, fit_all
from acrewatch.operators.filters import complete_cases
from acrewatch.operators.series import union_all
from acrewatch.operators.statistics import correlation_matrix
from acrewatch.sources.annual_table import ARCHIVE, read_annual
from acrewatch.sources.inputs import small_table

_BAND_SCHEMA = "measure string, step int, value double, trend_yield double, ci_low double, ci_high double"


def peak_analysis(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE
) -> DataFrame:
    """Correlate yield, peak NDVI and peak temperature, and regress yield on each peak feature."""
    peak_cols = ["max_ndvi", "max_temp"]
    return correlate_with_yield(
        read_annual(spark, data_dir, [YIELD, *peak_cols], table), peak_cols
    )


def fusion_analysis(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE
) -> DataFrame:
    """Test whether the product of peak NDVI and peak RVI correlates with yield better than either alone."""
    return correlate_with_yield(
        _peaks_with_fusion(spark, data_dir, table), ["max_rvi", "fusion"]
    )


def yield_trend_bands(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE, steps: int = 20
) -> DataFrame:
    """Compute yield trend lines with 95% confidence bands for each peak feature and the fusion index.

    For charting, each line is evaluated at evenly spaced values from the measure's minimum to its maximum.
    Measures with fewer than three rows or zero variance are skipped.
    """
    models = [
        YieldModel(name, (name,), min_rows=3) for name in (*PEAK.features, "fusion")
    ]
    bands = [small_table(spark, [], _BAND_SCHEMA)]
    for model, fit in fit_all(
        _peaks_with_fusion(spark, data_dir, table), models
    ).items():
        values = np.linspace(fit.moments.low[0], fit.moments.high[0], steps + 1)
        points = [
            {"measure": model.name, "step": step, "value": value}
            for step, value in enumerate(values)
        ]
        trend = fit.model.predicted()
        margin = fit.margin(for_one_observation=False)
        band_cols = {
            "trend_yield": trend,
            "ci_low": trend - margin,
            "ci_high": trend + margin,
        }
        grid = small_table(spark, points, _BAND_SCHEMA).withColumn(
            model.name, F.col("value")
        )
        bands.append(grid.withColumns(band_cols).drop(model.name))
    return union_all(bands)


def correlate_with_yield(measures: DataFrame, trend_cols: Sequence[str]) -> DataFrame:
    """Correlate all columns over rows with a yield, and regress yield on each of ``trend_cols``."""
    matrix = correlation_matrix(complete_cases(measures, [YIELD]), measures.columns)
    is_trend_pair = (F.col("measure_y") == YIELD) & F.col("measure_x").isin(*trend_cols)
    return matrix.withColumns(
        {
            name: F.when(is_trend_pair, F.col(name))
            for name in ("slope", "intercept", "r2")
        }
    )


def _peaks_with_fusion(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    peaks = read_annual(spark, data_dir, PEAK.columns, table)
    return peaks.withColumn("fusion", fusion_index(F.col("max_ndvi"), F.col("max_rvi")))
