"""Shared site-to-county and county yield lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acrewatch.operators.filters import filter_yield_records
from acrewatch.operators.yields import (
    join_county_yield,
    select_latest_yields,
    locate_sites,
)
from acrewatch.settings import Study
from acrewatch.sources.inputs import read_input
from acrewatch.sources.yield_responses import STATISTIC_KEY, explode_records


def latest_corn_yields(responses: DataFrame, study: Study) -> DataFrame:
    """Return the latest ``yield`` and its ``response_id`` per county and study year. Withheld yields are null."""
    statistic_filters = dict(
        zip(STATISTIC_KEY, (study.crop, study.statistic, study.unit))
    )
    records = filter_yield_records(
        explode_records(responses),
        study.first_yield_year,
        study.last_yield_year,
        statistic_filters,
    )
    return select_latest_yields(records)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "yield_responses")


def read_corn_yields(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    latest_yields = latest_corn_yields(read_responses(spark, data_dir), study)
    return latest_yields.where("yield IS NOT NULL").drop("response_id")


def read_located_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return locate_sites(
        read_input(spark, data_dir, "sites"), read_input(spark, data_dir, "boundaries")
    )


class SiteYields:
    """Lookup of each site's county and annual corn yields. ``read`` validates all required inputs."""

    def __init__(self, located_sites: DataFrame, yields: DataFrame) -> None:
        self.located_sites = located_sites
        self.yields = yields

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, study: Study) -> SiteYields:
        return cls(
            read_located_sites(spark, data_dir),
            read_corn_yields(spark, data_dir, study),
        )

    def attach(self, site_years: DataFrame) -> DataFrame:
        """Join ``lon``, ``lat``, the county and its ``yield`` onto rows with a ``site_id`` and ``year``."""
        return join_county_yield(site_years, self.located_sites, self.yields)
