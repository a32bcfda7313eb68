"""County-level crop statistics for each site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.operators.filters import filter_yield_records
from acrewatch.operators.joins import prepare_for_skew_join
from acrewatch.operators.yields import COUNTY_KEY, select_latest_yields, locate_sites
from acrewatch.session import session_settings
from acrewatch.settings import DEFAULT_STUDY
from acrewatch.sources.inputs import read_input, site_table
from acrewatch.sources.store import Store
from acrewatch.sources.text_files import SMALL_FILE_SETTINGS
from acrewatch.sources.yield_responses import STATISTIC_KEY, explode_records

DEFAULT_STATISTICS = (
    "CORN:YIELD:BU / ACRE",
    "CORN:YIELD:TONS / ACRE",
    "CORN:PRODUCTION:BU",
    "SOYBEANS:YIELD:BU / ACRE",
)


def site_crop_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    points: Sequence[float] = (),
    choices: Sequence[str] = DEFAULT_STATISTICS,
    first_year: int = DEFAULT_STUDY.first_yield_year,
    last_year: int = DEFAULT_STUDY.last_yield_year,
) -> DataFrame:
    """Write annual values for each site's county, for the requested crops, statistics and units.

    Each entry in ``choices`` has the format ``CROP:STATISTIC:UNIT``. ``points`` is a flat sequence of
    longitude, latitude pairs that overrides the sites in ``data_dir``. Each statistic is resolved independently
    from the latest response that contains it, and ``value`` applies to the whole county. Malformed responses
    and sites with no matching county produce no rows.
    """
    statistic_keys = [choice.split(":", len(STATISTIC_KEY) - 1) for choice in choices]
    if (
        len(points) % 2
        or not statistic_keys
        or any(len(key) != len(STATISTIC_KEY) for key in statistic_keys)
    ):
        raise ValueError(
            "Points come as pairs of longitude and latitude, and choices as CROP:STATISTIC:UNIT"
        )
    sites = (
        site_table(spark, zip(points[::2], points[1::2]))
        if points
        else read_input(spark, data_dir, "sites")
    )
    located_sites = locate_sites(sites, read_input(spark, data_dir, "boundaries"))

    records = explode_records(read_input(spark, data_dir, "yield_responses"))
    filtered_records = filter_yield_records(records, first_year, last_year, {}).where(
        F.array(*STATISTIC_KEY).isin(*map(F.lit, statistic_keys))
    )
    site_stats = located_sites.join(
        prepare_for_skew_join(
            select_latest_yields(filtered_records, *STATISTIC_KEY).where(
                "yield IS NOT NULL"
            )
        ),
        COUNTY_KEY,
    )
    result = site_stats.select(
        "site_id", *COUNTY_KEY, *STATISTIC_KEY, "year", F.col("yield").alias("value")
    )
    with session_settings(spark, SMALL_FILE_SETTINGS):
        return Store(spark, out_dir).write("site_crop_statistics", result)
