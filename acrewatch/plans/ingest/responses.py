"""Parsing and auditing of saved responses from the harvest statistics service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.plans.counties import read_responses
from acrewatch.sources.store import Store
from acrewatch.sources.yield_responses import (
    record_texts,
    explode_records,
    with_outcome,
)


def load_yield_records(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write every response record as a typed row, without filtering by crop or statistic.

    Responses without a parseable data array are quarantined with their payload and the reason.
    """
    responses = read_responses(spark, data_dir)
    store = Store(spark, out_dir)
    store.write(
        "unreadable_responses",
        with_outcome(responses.where(record_texts(F.col("payload")).isNull())),
    )
    return store.write("yield_records", explode_records(responses))


def yield_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt counts and latest outcome for each requested county-year.

    This distinguishes retryable requests from values that the service withholds.
    """
    responses = with_outcome(read_responses(spark, data_dir))
    return responses.groupBy("state_name", "county_name", "crop_year").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("outcome") == "ok").alias("ok_attempts"),
        F.max("response_id").alias("response_id"),
        F.max_by("outcome", "response_id").alias("outcome"),
    )
