"""Regional rollups, rankings and yield correlations for seasonal site metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.dates import calendar_parts
from acrewatch.functions.labels import ALL, UNKNOWN
from acrewatch.operators.features import annual_features, monthly_means
from acrewatch.operators.filters import is_positive
from acrewatch.operators.ranking import top_n
from acrewatch.operators.series import union_all
from acrewatch.operators.statistics import Trend, with_baseline
from acrewatch.operators.yields import COUNTY_KEY
from acrewatch.operators.zonal import ZONE
from acrewatch.plans.counties import SiteYields, read_located_sites
from acrewatch.plans.observations import Observations
from acrewatch.settings import DEFAULT_STUDY, Study

MONTHLY_MEASURES = ["ndvi", "rvi", "vh", "temp_c", "precip_mm"]
MIN_BASELINE_YEARS = 3


def site_yields(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return reported corn yields for each site's county, shown on the dashboard as bars behind the NDVI series.

    No imagery is required, so the result includes sites that the collection pipeline skips.
    """
    yield_lookup = SiteYields.read(spark, data_dir, study)
    return yield_lookup.located_sites.join(yield_lookup.yields, COUNTY_KEY).select(
        "site_id", *COUNTY_KEY, "year", "yield"
    )


def regional_crop_summary(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate July NDVI and yield per year at the county, state and overall levels.

    NDVI is averaged over sites. Yield is averaged over counties, since all sites in a county share the
    same value.
    """
    obs = Observations.read(spark, data_dir, study)
    yield_lookup = SiteYields.read(spark, data_dir, study)
    site_years = yield_lookup.attach(obs.site_years())
    positive_ndvi = F.when(is_positive("july_ndvi"), F.col("july_ndvi"))
    county_stats = (
        site_years.fillna({"state_name": UNKNOWN})
        .groupBy("year", *COUNTY_KEY)
        .agg(
            F.count("*").alias("sites"),
            F.sum(positive_ndvi).alias("green_sum"),
            F.count(positive_ndvi).alias("green_sites"),
            F.max("yield").alias("yield"),
        )
    )
    scope = F.when(F.grouping("state_name") == 1, "all").when(
        F.grouping("county_name") == 1, "state"
    )
    region_stats = county_stats.groupingSets(
        [["year", *COUNTY_KEY], ["year", "state_name"], ["year"]], "year", *COUNTY_KEY
    ).agg(
        scope.otherwise("county").alias("scope"),
        F.sum("sites").alias("sites"),
        F.try_divide(F.sum("green_sum"), F.sum("green_sites")).alias("july_ndvi"),
        F.count("yield").alias("yield_counties"),
        F.avg("yield").alias("mean_yield"),
    )
    summary = region_stats.fillna(ALL, COUNTY_KEY)
    return summary.select(
        "year",
        "scope",
        *COUNTY_KEY,
        "sites",
        "july_ndvi",
        "yield_counties",
        "mean_yield",
    )


def month_yield_correlations(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Correlate each measure with yield by calendar month, to validate the choice of July features."""
    obs = Observations.read(spark, data_dir, study)
    yield_lookup = SiteYields.read(spark, data_dir, study)
    monthly = monthly_means(obs.series(), [ZONE]).select(
        ZONE, *calendar_parts(F.col("date")), *MONTHLY_MEASURES
    )
    # Add a placeholder row per month so months with no data still appear in the result.
    month_spine = spark.range(1, 13, 1, 1).select(
        F.col("id").cast("int").alias("month")
    )
    monthly_with_yield = union_all(
        [yield_lookup.attach(obs.to_sites(monthly)), month_spine]
    )
    long_df = monthly_with_yield.unpivot(
        ["month", "yield"], MONTHLY_MEASURES, "measure", "value"
    )
    trends = long_df.groupBy("month", "measure").agg(
        *Trend.of(F.col("value"), F.col("yield")).columns()
    )
    return trends.drop("intercept", "r2")


def weakest_sites(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY, places: int = 5
) -> DataFrame:
    """Return the sites with the lowest July NDVI relative to their mean in other years, per state and year."""
    obs = Observations.read(spark, data_dir, study)
    features = annual_features(obs.series(), [ZONE]).where(is_positive("july_ndvi"))
    baselines = with_baseline(features, [ZONE], "year", "july_ndvi").where(
        F.col("others") >= MIN_BASELINE_YEARS
    )
    ratios = baselines.select(
        ZONE,
        "year",
        "july_ndvi",
        F.col("others_mean").alias("usual_ndvi"),
        F.try_divide("july_ndvi", "others_mean").alias("ratio"),
    )
    site_states = read_located_sites(spark, data_dir).where("state_name IS NOT NULL")
    # Round the ratio so sites that differ only by floating-point error are treated as ties.
    sort_keys = [F.round("ratio", 9), "site_id"]
    ranked = top_n(
        obs.to_sites(ratios).join(site_states, "site_id"),
        ["state_name", "year"],
        sort_keys,
        places,
    )
    return ranked.select(
        "state_name", "year", "place", "site_id", "july_ndvi", "usual_ndvi", "ratio"
    )
