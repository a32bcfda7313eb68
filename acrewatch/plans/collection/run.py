"""End-to-end collection pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.operators.features import annual_features, monthly_means, with_year
from acrewatch.operators.series import union_all
from acrewatch.plans.collection.daily import DAILY_TABLE, store_daily
from acrewatch.plans.collection.reports import (
    ANNUAL_TABLE,
    MONTHLY_TABLE,
    select_annual_columns,
    store_annual,
    store_monthly,
)
from acrewatch.plans.counties import SiteYields
from acrewatch.plans.observations import Observations
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.store import Store


def collection_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    july_temp: bool = False,
) -> DataFrame:
    """Overwrite the daily, monthly and annual tables, and return summary statistics for each.

    All inputs are validated before anything is written. The time series is computed once, and the monthly
    and annual tables are derived from the stored daily table. Each step fully overwrites its output, so an
    interrupted run can safely be restarted.
    """
    obs = Observations.read(spark, data_dir, study)
    yield_lookup = SiteYields.read(spark, data_dir, study)
    store = Store(spark, out_dir)
    daily = store_daily(obs, store)
    monthly = store_monthly(store, monthly_means(daily, ["site_id"]))
    annual = store_annual(
        store,
        select_annual_columns(
            yield_lookup.attach(annual_features(daily, ["site_id"])), july_temp
        ),
    )
    return union_all(
        [
            _summarize_table(DAILY_TABLE, with_year(daily), "ndvi"),
            _summarize_table(MONTHLY_TABLE, with_year(monthly), "ndvi"),
            _summarize_table(ANNUAL_TABLE, annual, "july_ndvi"),
        ]
    )


def _summarize_table(table_name: str, table: DataFrame, ndvi_col: str) -> DataFrame:
    return table.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("site_id").alias("site_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg(ndvi_col).alias("mean_ndvi"),
    )
