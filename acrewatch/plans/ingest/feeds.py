"""Validation and auditing of the raw sensor feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.dates import utc_date
from acrewatch.functions.numbers import total
from acrewatch.operators.filters import all_finite, in_period
from acrewatch.operators.series import union_all
from acrewatch.plans.observations import union_feeds
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.inputs import read_feeds, read_input
from acrewatch.sources.schemas import SENSOR_BANDS
from acrewatch.sources.store import Store

OBSERVATIONS_TABLE = "observations"


def load_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write valid rows from all three feeds, partitioned by sensor and year, and quarantine the rest with a reason.

    A single write handles both, so the feeds are read once: the ``observations`` table has the partitions
    ``shelf=accepted`` and ``shelf=quarantined``. Returns the stored row and scene counts per outcome.
    """
    feeds = read_feeds(spark, data_dir)
    validated = union_feeds(
        {
            sensor: raw.withColumn("outcome", _validation_outcome(sensor, study))
            for sensor, raw in feeds.items()
        }
    )
    status = F.when(F.col("outcome") == "accepted", "accepted").otherwise("quarantined")
    output_df = validated.withColumns(
        {"shelf": status, "year": F.year(utc_date(F.col("ts")))}
    )
    partition_cols = ["shelf", "sensor", "year"]
    stored = Store(spark, out_dir).write(
        OBSERVATIONS_TABLE, output_df.hint("rebalance", *partition_cols), partition_cols
    )
    return stored.groupBy("sensor", "year", "outcome").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("scene_id").alias("scene_count"),
    )


def _validation_outcome(sensor: str, study: Study) -> Column:
    """Return ``accepted``, or the rejection reason for the first validation rule a row fails."""
    bands = SENSOR_BANDS[sensor]
    is_optical = sensor == "optical"
    rules = {
        "out_of_period": in_period(study.start, study.end),
        "cloudy": F.col("cloud_pct") < study.cloud_limit if is_optical else F.lit(True),
        "missing_measure": all_finite(bands),
        "negative_band": F.least(*bands) >= 0 if is_optical else F.lit(True),
    }
    return F.coalesce(
        *(F.when(~passed.eqNullSafe(True), reason) for reason, passed in rules.items()),
        F.lit("accepted"),
    )


def scene_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the scene catalogue with the delivered pixels.

    Flags scenes that were never delivered or are missing from the catalogue. More rows than positions
    indicate a redelivered scene, and the first and last ingestion timestamps show the delivery delay.
    """
    key_cols = ["sensor", "scene_id"]
    pixels = union_feeds(read_feeds(spark, data_dir, ["optical", "radar"]))
    # Compute the two distinct counts separately to avoid shuffling every pixel once per distinct aggregate.
    deliveries = pixels.groupBy(*key_cols, "ingested_at").agg(
        F.count("*").alias("rows")
    )
    positions = pixels.select(*key_cols, "lon", "lat").distinct()
    catalogue = read_input(spark, data_dir, "scenes").select(
        *key_cols, F.lit(True).alias("listed")
    )

    status = F.when(F.count("rows") == 0, "not_delivered").when(
        F.count("listed") == 0, "not_listed"
    )
    return (
        union_all([deliveries, positions, catalogue])
        .groupBy(*key_cols)
        .agg(
            status.otherwise("delivered").alias("status"),
            total(F.col("rows")).alias("row_count"),
            F.count("lon").alias("positions"),
            F.count("ingested_at").alias("deliveries"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
