"""Jobs that write the monthly and annual tables and their CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acrewatch.functions.labels import location_key
from acrewatch.operators.features import annual_features, annual_peaks
from acrewatch.operators.zonal import ZONE
from acrewatch.plans.collection.daily import SKIPPED_TABLE
from acrewatch.plans.counties import SiteYields
from acrewatch.plans.observations import (
    SCENE_COUNTS,
    Observations,
    fill_days,
    drop_skipped_zones,
)
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.incremental import KeyedTable, hashed
from acrewatch.sources.store import Store
from acrewatch.sources.workspace import materialized

ANNUAL_TABLE = "annual_summary"
MONTHLY_TABLE = "monthly_data"
PEAK_TABLE = "annual_peak_report"

# Column-to-header mappings for each CSV export.
ANNUAL_CSV = {
    "location": "Location",
    "year": "Year",
    "yield": "Yield",
    "july_ndvi": "July_NDVI",
    "july_rvi": "July_RVI",
    "july_precip": "July_Precip",
    "july_gdd": "July_GDD",
    "max_ndvi": "Max_NDVI",
    "max_rvi": "Max_RVI",
    "max_temp": "Max_Temp",
}
MONTHLY_CSV = {
    "site_id": "site_id",
    "date": "date",
    "temp_c": "Temp_C",
    "precip_mm": "Precip_mm",
    "ndvi": "NDVI",
    "rvi": "RVI",
    "vh": "VH",
}
PEAK_CSV = {
    "site_id": "site_id",
    "year": "Year",
    "usda_yield_bu_acre": "USDA_Yield_bu_acre",
    "max_ndvi": "Max_NDVI",
    "max_ndvi_date": "Max_NDVI_Date",
    "max_rvi": "Max_RVI",
    "max_temp_c": "Max_Temp_C",
    "max_temp_date": "Max_Temp_Date",
}


def select_annual_columns(site_years: DataFrame, july_temp: bool = False) -> DataFrame:
    """Select the annual table's columns from annual features already joined to county yields."""
    with_location = site_years.withColumn(
        "location", location_key(F.col("lon"), F.col("lat"))
    )
    return with_location.select(
        "site_id", *ANNUAL_CSV, *(["july_temp"] if july_temp else [])
    )


def annual_table(store: Store, schema: StructType) -> KeyedTable:
    """Return the annual table, hash-partitioned by ``site_id`` so a refresh can replace individual sites."""
    return KeyedTable(store, ANNUAL_TABLE, schema, hashed("site_id"))


def store_annual(store: Store, annual: DataFrame) -> DataFrame:
    table = annual_table(store, annual.schema)
    table.overwrite(annual)
    return export_annual_csv(store, table.read())


def export_annual_csv(store: Store, annual: DataFrame) -> DataFrame:
    """Overwrite the annual table's CSV export and return the input DataFrame unchanged."""
    header = ANNUAL_CSV | (
        {"july_temp": "July_Temp"} if "july_temp" in annual.columns else {}
    )
    store.write_csv(ANNUAL_TABLE, annual, ["site_id", "year"], header)
    return annual


def store_monthly(store: Store, monthly: DataFrame) -> DataFrame:
    stored_df = store.write(MONTHLY_TABLE, monthly)
    store.write_csv(MONTHLY_TABLE, stored_df, ["site_id", "date"], MONTHLY_CSV)
    return stored_df


def annual_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    july_temp: bool = False,
) -> DataFrame:
    """Write July features, annual peaks and county corn yield for each site and year.

    This is the training table for the yield models. Corn pollinates in July, making it the most predictive
    month for yield. ``july_temp`` adds the mean July temperature, which one of the models requires.
    """
    obs = Observations.read(spark, data_dir, study)
    yield_lookup = SiteYields.read(spark, data_dir, study)
    # Keep skipped sites in this small aggregate so they can be listed without a second scan.
    features = annual_features(fill_days(obs.bundled()), [ZONE, *SCENE_COUNTS])
    store = Store(spark, out_dir)
    with materialized(yield_lookup.attach(obs.to_sites(features))) as site_years:
        store.write(
            SKIPPED_TABLE,
            obs.skipped(site_years.select("site_id", *SCENE_COUNTS).distinct()),
        )
        return store_annual(
            store, select_annual_columns(drop_skipped_zones(site_years), july_temp)
        )


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write total precipitation and mean temperature, indices and backscatter for each site and month."""
    obs = Observations.read(spark, data_dir, study)
    return store_monthly(Store(spark, out_dir), obs.site_months())


def annual_peak_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write peak NDVI and temperature with their dates, peak RVI and county yield for each site and year."""
    obs = Observations.read(spark, data_dir, study)
    yield_lookup = SiteYields.read(spark, data_dir, study)
    peaks = yield_lookup.attach(obs.to_sites(annual_peaks(obs.series(), [ZONE])))
    store = Store(spark, out_dir)
    stored_df = store.write(
        PEAK_TABLE,
        peaks.withColumnRenamed("yield", "usda_yield_bu_acre").select(*PEAK_CSV),
    )
    store.write_csv(PEAK_TABLE, stored_df, ["site_id", "year"], PEAK_CSV)
    return stored_df
