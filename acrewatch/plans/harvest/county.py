"""County corn yields: reported values, linear trends and imputation of missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acrewatch.operators.graph import propagate_means
from acrewatch.operators.joins import prepare_for_skew_join
from acrewatch.operators.polygons import outline_edges, shared_borders
from acrewatch.operators.yields import COUNTY_KEY, COUNTY_YEAR_KEY
from acrewatch.plans.counties import read_corn_yields
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.inputs import read_input
from acrewatch.sources.workspace import materialize

MIN_TREND_YEARS = 3


def county_yields(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one corn yield in bushels per acre for each county and year with a reported value.

    The latest response takes precedence, so a yield that was later withheld is excluded. Malformed
    responses are skipped.
    """
    return read_corn_yields(spark, data_dir, study)


def county_yield_trends(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each yield with its county's linear trend to separate long-term gains from weather effects."""
    county_window = Window.partitionBy(*COUNTY_KEY)
    yield_col = F.col("yield")
    year_col = F.col("year")
    year_count = F.count("*").over(county_window)
    slope = F.when(
        year_count >= MIN_TREND_YEARS,
        F.regr_slope(yield_col, year_col).over(county_window),
    )
    trend = F.avg(yield_col).over(county_window) + slope * (
        year_col - F.avg(year_col).over(county_window)
    )
    return (
        read_corn_yields(spark, data_dir, study)
        .withColumns(
            {"years": year_count, "slope": F.round(slope, 9), "trend_yield": trend}
        )
        .withColumn(
            "relative_yield",
            F.when(F.col("trend_yield") > 0, yield_col / F.col("trend_yield")),
        )
    )


def neighbour_yield_fill(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return a yield for every county and year, imputing missing values from adjacent counties.

    A county with no yield gets the mean of its neighbours that were reported or imputed in an earlier
    iteration. ``hops`` is the graph distance to the nearest reporting county and indicates how reliable
    the estimate is.
    """
    normalized_keys = {name: F.upper(name) for name in COUNTY_KEY}
    counties = materialize(
        outline_edges(
            read_input(spark, data_dir, "boundaries").withColumns(normalized_keys)
        )
    )
    years = F.explode(
        F.sequence(F.lit(study.first_yield_year), F.lit(study.last_yield_year))
    ).alias("year")
    county_years = counties.select(
        "county_id", *COUNTY_KEY, F.col("outline").alias("node"), years
    )
    yields = prepare_for_skew_join(read_corn_yields(spark, data_dir, study))
    reported_yields = materialize(
        county_years.join(yields, COUNTY_YEAR_KEY, "left").drop(*COUNTY_KEY)
    )

    nodes = reported_yields.groupBy("node", "year").agg(
        F.avg("yield").alias("value"),
        F.count("yield").alias("known"),
        F.count_if(F.isnull("yield")).alias("unknown"),
    )
    edges = shared_borders(counties).select(
        F.col("outline").alias("node"), F.col("other").alias("source")
    )
    return reported_yields.join(
        propagate_means(nodes, edges, ["year"]), ["node", "year"], "left"
    ).select(
        "county_id",
        "year",
        F.coalesce("yield", "value").alias("yield"),
        F.when(F.isnotnull("yield"), 0).otherwise(F.col("hops")).alias("hops"),
    )
