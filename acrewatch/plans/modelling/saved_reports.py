"""Yield report built from annual tables saved as CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.models.linear import FitError
from acrewatch.models.presets import STANDARDIZED, YIELD
from acrewatch.plans.ingest.reports import validate_report_lines
from acrewatch.plans.modelling.report import REPORT_TABLES, YieldReport
from acrewatch.sources.inputs import reading, small_table
from acrewatch.sources.numbering import with_global_row_number
from acrewatch.sources.report_files import ALL_MEASURES
from acrewatch.sources.store import Store
from acrewatch.sources.text_files import read_report_folder
from acrewatch.sources.workspace import SharedPath, materialized

log = logging.getLogger(__name__)

SAVED_TABLE = "saved_annual"
FILES_TABLE = "saved_files"
STATUS_TABLE = "yield_report_status"


def saved_csv_yield_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Combine a directory of annual CSV files into the ``saved_annual`` table, and write its yield report.

    Each file has its own header and requires only year and yield columns. Invalid files and lines are quarantined
    as in ``load_report_files``, and ``saved_files`` maps each ``file_id`` to its file. Returns every accepted line,
    with its fitted yield and error if it has a yield and the model's July features. If no model can be fitted,
    ``yield_report_status`` records the reason, and any existing report tables are truncated.
    """
    store = Store(spark, out_dir)
    line_key = ["file_id", "line_no"]
    with reading("annual CSV files", data_dir):
        raw_files = read_report_folder(spark, str(data_dir))
    with materialized(raw_files) as files:
        store.write(FILES_TABLE, files.drop("csv_text"))
        valid_lines = validate_report_lines(
            files, store, ("year", "yield"), ALL_MEASURES
        )
        annual = store.write(
            SAVED_TABLE,
            with_global_row_number(valid_lines, line_key).withColumnRenamed(
                "number", "row_id"
            ),
        )

    predicted = F.lit(None).cast("double")
    error_message = None
    try:
        report = YieldReport.read(spark, store.root, SAVED_TABLE)
    except FitError as error:
        error_message = str(error)
        log.warning("No yield report: %s", error_message)
        for name in REPORT_TABLES:
            if SharedPath(spark, store.path(name)).exists():
                store.write(name, small_table(spark, [], store.read(name).schema))
    else:
        report.save(store)
        predicted = F.when(STANDARDIZED.can_learn_from(), report.fit.model.predicted())
    status = {"fitted": error_message is None, "problem": error_message}
    store.write(
        STATUS_TABLE, small_table(spark, [status], "fitted boolean, problem string")
    )

    scored = annual.withColumn(YIELD, F.col("yield")).withColumn("predicted", predicted)
    return scored.withColumn("error", F.col("predicted") - F.col("yield")).drop(
        YIELD, "row_id", "july_temp"
    )
