"""Yield report covering the July model's goodness of fit, feature effects and errors.

All metrics are in-sample and do not measure forecast accuracy;
use the validation jobs for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.functions.labels import impact_direction, year_location_label
from acrewatch.models.presets import INTERACTION, STANDARDIZED, YIELD, YieldModel
from acrewatch.operators.statistics import standardize, value_range
from acrewatch.plans.collection.reports import ANNUAL_TABLE, annual_summary
from acrewatch.settings import DEFAULT_STUDY, Study
from acrewatch.sources.annual_table import ARCHIVE, read_annual
from acrewatch.sources.inputs import small_table
from acrewatch.sources.store import Store

ROW_KEY = ["row_id", "location_key", "crop_year"]
REPORT_TABLES = (
    "yield_report_accuracy",
    "yield_report_impact",
    "yield_report_label_errors",
    "yield_report",
)

# Display labels for the report's features.
FEATURE_LABELS = {
    "july_ndvi": "Greenness (NDVI)",
    "july_rvi": "Volume (RVI)",
    "july_gdd": "Heat Stress (GDD)",
}


class YieldReport:
    """Fits a model to a site-year table and builds the report tables for that fit."""

    def __init__(self, annual: DataFrame, model: YieldModel = STANDARDIZED) -> None:
        self.fit = model.fit(annual)
        score_cols = {"actual": F.col(YIELD), "predicted": self.fit.model.predicted()}
        self.scored = model.training_rows(annual).withColumns(score_cols)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, table: str) -> YieldReport:
        return cls(
            read_annual(spark, data_dir, [*ROW_KEY, *STANDARDIZED.columns], table)
        )

    def errors(self) -> DataFrame:
        label = year_location_label(F.col("crop_year"), F.col("location_key")).alias(
            "year_loc"
        )
        error = (F.col("predicted") - F.col("actual")).alias("error")
        return self.scored.select(*ROW_KEY, label, "actual", "predicted", error)

    def label_errors(self) -> DataFrame:
        return (
            self.errors()
            .groupBy("year_loc")
            .agg(F.count("*").alias("n"), F.avg("error").alias("mean_error"))
        )

    def accuracy(self) -> DataFrame:
        r2 = F.lit(self.fit.r2).cast("double")
        low, high = value_range("actual", "predicted")
        return self.scored.agg(
            F.count("*").alias("n"),
            r2.alias("r2"),
            F.when(r2.isNotNull(), F.regr_slope("predicted", "actual")).alias("slope"),
            F.when(r2.isNotNull(), F.regr_intercept("predicted", "actual")).alias(
                "intercept"
            ),
            low.alias("range_min"),
            high.alias("range_max"),
        )

    def impact(self) -> DataFrame:
        rows = [
            {
                "feature": row["term"],
                "label": FEATURE_LABELS.get(row["term"], row["term"]),
                "impact": row["estimate"],
            }
            for row in self.fit.coefficients()[1:]
        ]
        impacts = small_table(
            self.scored.sparkSession,
            rows,
            "feature string, label string, impact double",
        )
        return impacts.withColumn("direction", impact_direction(F.col("impact")))

    def save(self, store: Store) -> DataFrame:
        """Write the ``REPORT_TABLES`` and return the errors table, read back from the store."""
        tables = self.accuracy(), self.impact(), self.label_errors(), self.errors()
        return [store.write(name, table) for name, table in zip(REPORT_TABLES, tables)][
            -1
        ]


def yield_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = ARCHIVE,
) -> DataFrame:
    """Write the four report tables and return each site-year's error. Positive errors are over-predictions."""
    return YieldReport.read(spark, data_dir, table).save(Store(spark, out_dir))


def collected_yield_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run the pipeline end to end: write the annual table from raw observations, then build the report from it."""
    root = Store(spark, out_dir).root
    annual_summary(spark, data_dir, out_dir=root, study=study)
    return yield_report(spark, root, out_dir=root, table=ANNUAL_TABLE)


def yield_report_accuracy(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE
) -> DataFrame:
    """Return a one-row summary of fitted versus actual yields: R-squared, trend line and combined range."""
    return YieldReport.read(spark, data_dir, table).accuracy()


def yield_report_impact(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE
) -> DataFrame:
    """Return the yield change, in bushels per acre, for one standard deviation of NDVI, RVI or degree days."""
    return YieldReport.read(spark, data_dir, table).impact()


def yield_report_label_errors(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE
) -> DataFrame:
    """Return the mean error per year-location label. Each label groups locations of similar longitude."""
    return YieldReport.read(spark, data_dir, table).label_errors()


def standardized_features(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE
) -> DataFrame:
    """Return the report's three features as z-scores, computed over complete site-years only."""
    train_df = STANDARDIZED.training_rows(
        read_annual(spark, data_dir, ["row_id", *STANDARDIZED.columns], table)
    )
    z_score_names = {
        name: name.replace("july_", "z_") for name in STANDARDIZED.features
    }
    return standardize(train_df, z_score_names).select(
        "row_id", YIELD, *z_score_names.values()
    )


def interaction_predictions(
    spark: SparkSession, data_dir: str, *, table: str = ARCHIVE
) -> DataFrame:
    """Return fitted and actual yields for the interaction model, with R-squared and the identity line endpoints."""
    report = YieldReport(
        read_annual(spark, data_dir, ["row_id", *INTERACTION.columns], table),
        INTERACTION,
    )
    low, high = report.scored.agg(*value_range("actual", "predicted")).first()
    constants = {"r2": report.fit.r2, "line_min": low, "line_max": high}
    return report.scored.select(
        "row_id",
        "actual",
        "predicted",
        *(F.lit(value).cast("double").alias(name) for name, value in constants.items()),
    )
