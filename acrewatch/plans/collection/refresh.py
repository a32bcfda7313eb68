"""Incremental refresh of the annual table for sites affected by late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acrewatch.functions.dates import utc_midnight
from acrewatch.operators.zonal import ZONE
from acrewatch.plans.collection.reports import (
    ANNUAL_TABLE,
    select_annual_columns,
    annual_table,
    export_annual_csv,
)
from acrewatch.plans.counties import SiteYields
from acrewatch.plans.observations import Observations, union_readings
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.store import Store
from acrewatch.sources.workspace import materialize, scratch_folder

REFRESHED_TABLE = "refreshed_sites"

# Cutoff for late-arriving data. The last season's regular loads are complete by this date.
LATE_SINCE = date(2024, 12, 1)


def refresh_annual_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    since: date = LATE_SINCE,
) -> DataFrame:
    """Incrementally update the ``annual_summary`` table and its CSV export with late-arriving data.

    Rows ingested on or after ``since`` are considered late. If the table does not exist, it is first built
    from the earlier rows. A single late scene can change gap-filled values in any year, so all years are
    recomputed for each affected site. These sites are written to ``refreshed_sites`` and flagged in the result.
    The job is idempotent, even after an interrupted run. All runs against a store must use the same ``study``.
    """
    obs = Observations.read(spark, data_dir, study)
    store = Store(spark, out_dir)
    is_late = F.col("ingested_at") >= utc_midnight(since)

    with scratch_folder(spark) as scratch_dir:
        lookup = SiteYields.read(spark, data_dir, study)
        yield_lookup = SiteYields(
            materialize(lookup.located_sites, scratch_dir),
            materialize(lookup.yields, scratch_dir),
        )

        is_built = annual_table(store, StructType()).is_built()
        has_july_temp = is_built and "july_temp" in store.read(ANNUAL_TABLE).columns
        affected_sites = store.write(
            REFRESHED_TABLE, find_affected_sites(obs.where(is_late))
        )
        updates = select_annual_columns(
            yield_lookup.attach(
                Observations(affected_sites, obs.feeds, study).site_years()
            ),
            has_july_temp,
        )

        table = annual_table(store, updates.schema)
        if not is_built:
            table.overwrite(
                select_annual_columns(
                    yield_lookup.attach(obs.where(~is_late).site_years())
                )
            )
        table.replace(affected_sites, ["site_id"], updates)
    refresh_flags = affected_sites.select("site_id", F.lit(True).alias("refreshed"))
    return (
        export_annual_csv(store, table.read())
        .join(refresh_flags, "site_id", "left")
        .fillna({"refreshed": False})
    )


def find_affected_sites(batch: Observations) -> DataFrame:
    """Return sites whose bounding box contains a row that passes the study filters, regardless of its values."""
    zones = (
        batch.zones.match(union_readings(batch.feeds, batch.study))
        .select(ZONE)
        .distinct()
    )
    return batch.sites.join(batch.to_sites(zones), "site_id", "left_semi")
