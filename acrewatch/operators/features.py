"""Monthly, seasonal and annual crop features computed from a gap-filled daily series."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acrewatch.functions.agronomy import gdd
from acrewatch.functions.dates import in_season, month_start
from acrewatch.functions.numbers import total
from acrewatch.settings import JULY, SEASON_MONTHS

# Values within this tolerance count as the peak, so floating-point error does not affect the peak date.
PEAK_TOLERANCE = 1e-9


def with_year(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumn("year", F.year("date"))


def month_aggregates(month: int) -> dict[str, Column]:
    """Return aggregate expressions for one month of a year's rows.

    NDVI and RVI are 0 if the month has no rows, and null if it has rows but no values. Models that
    need to exclude these zeros filter on positive NDVI.
    """
    in_month = F.month("date") == month
    days = F.count_if(in_month)

    def mask_to_month(name: str) -> Column:
        return F.when(in_month, F.col(name))

    return {
        "days": days,
        "ndvi": F.when(days > 0, F.avg(mask_to_month("ndvi"))).otherwise(0.0),
        "rvi": F.when(days > 0, F.avg(mask_to_month("rvi"))).otherwise(0.0),
        "temp_c": F.avg(mask_to_month("temp_c")),
        "precip_mm": total(mask_to_month("precip_mm")),
        "gdd": total(gdd(mask_to_month("temp_c"))),
    }


def annual_features(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the July features used by the yield models and the annual peaks, per key and year."""
    july = month_aggregates(JULY)
    return (
        with_year(daily_df)
        .groupBy(*keys, "year")
        .agg(
            july["ndvi"].alias("july_ndvi"),
            july["rvi"].alias("july_rvi"),
            july["temp_c"].alias("july_temp"),
            july["precip_mm"].alias("july_precip"),
            july["gdd"].alias("july_gdd"),
            F.max("ndvi").alias("max_ndvi"),
            F.max("rvi").alias("max_rvi"),
            F.max("temp_c").alias("max_temp"),
        )
    )


def features_by_month(
    daily_df: DataFrame, keys: Sequence[str], months: tuple[int, int] = SEASON_MONTHS
) -> DataFrame:
    """Compute :func:`month_aggregates` for each month in the range, for every key and year in the input."""

    def build_month_struct(month: int) -> Column:
        features = (
            value.alias(name) for name, value in month_aggregates(month).items()
        )
        return F.struct(F.lit(month).alias("month"), *features)

    month_structs = F.array(
        *(build_month_struct(month) for month in range(months[0], months[1] + 1))
    )
    annual_df = (
        with_year(daily_df).groupBy(*keys, "year").agg(month_structs.alias("months"))
    )
    return annual_df.select(*keys, "year", F.inline_outer("months"))


def first_date_at(column: str, threshold: Column) -> Column:
    """Return an aggregate expression for the earliest date on which ``column`` reaches ``threshold``."""
    return F.min(F.when(F.col(column) >= threshold - PEAK_TOLERANCE, F.col("date")))


def _filter_peak_candidates(
    df: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Drop rows that are not within tolerance of their key's batch maximum in any column, without a shuffle.

    A row near its key's global maximum is also near its batch maximum, so all peaks and peak dates are preserved.
    """
    tolerance = PEAK_TOLERANCE

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pdf = batch.select(keys + columns).to_pandas(integer_object_nulls=True)
            groups = pdf.groupby(keys, dropna=False, sort=False)
            group_max = groups[columns].transform("max")
            keep = groups.cumcount().to_numpy() == 0
            for name in columns:
                is_below_max = (
                    pdf[name].to_numpy() < group_max[name].to_numpy() - tolerance
                )
                keep |= (
                    batch[name].is_valid().to_numpy(zero_copy_only=False)
                    & ~is_below_max
                )
            yield batch.filter(keep)

    projected_df = df.select(*keys, "date", *columns)
    return projected_df.mapInArrow(filter_batches, projected_df.schema)


def annual_peaks(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute peak NDVI, RVI and temperature per key and year, with the dates of the NDVI and temperature peaks."""
    year_window = Window.partitionBy(*keys, "year")
    peak_cols = {
        "top_ndvi": F.max("ndvi").over(year_window),
        "top_temp": F.max("temp_c").over(year_window),
    }
    candidates_df = _filter_peak_candidates(
        with_year(daily_df), [*keys, "year"], ["ndvi", "rvi", "temp_c"]
    )
    return (
        candidates_df.withColumns(peak_cols)
        .groupBy(*keys, "year")
        .agg(
            F.max("ndvi").alias("max_ndvi"),
            first_date_at("ndvi", F.col("top_ndvi")).alias("max_ndvi_date"),
            F.max("rvi").alias("max_rvi"),
            F.max("temp_c").alias("max_temp_c"),
            first_date_at("temp_c", F.col("top_temp")).alias("max_temp_date"),
        )
    )


def monthly_means(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum precipitation and average the other measures per key and month, with ``date`` set to the month start."""
    return daily_df.groupBy(*keys, month_start(F.col("date")).alias("date")).agg(
        F.avg("temp_c").alias("temp_c"),
        F.sum("precip_mm").alias("precip_mm"),
        *(F.avg(name).alias(name) for name in ("ndvi", "rvi", "vh")),
    )


def season_heat(
    daily_df: DataFrame, keys: Sequence[str], months: tuple[int, int] = SEASON_MONTHS
) -> DataFrame:
    """Count in-season days with a temperature and sum their growing degree days, per key and year."""
    temperature = F.when(in_season(F.col("date"), months), F.col("temp_c"))
    return (
        with_year(daily_df)
        .groupBy(*keys, "year")
        .agg(
            F.count(temperature).alias("season_days"),
            total(gdd(temperature)).alias("gdd"),
        )
    )
