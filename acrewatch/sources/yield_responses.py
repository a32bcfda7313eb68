"""Parsing of saved harvest statistics API responses, whose payloads are ``{"data": [record, ...]}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.functions.numbers import parse_number

# Records are extracted as strings and parsed individually, so that a malformed one does not affect the rest.
BODY_SCHEMA = "data array<string>"
RECORD_SCHEMA = (
    "state_name string, county_name string, year string, commodity_desc string, "
    "statisticcat_desc string, unit_desc string, Value string"
)

# The fields that identify a record's statistic, and their values for corn yield in bushels per acre.
STATISTIC_KEY = ("commodity_desc", "statisticcat_desc", "unit_desc")
CORN_YIELD = dict(zip(STATISTIC_KEY, ("CORN", "YIELD", "BU / ACRE")))

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_blank(payload: Column) -> Column:
    return payload.isNull() | ~payload.rlike(r"(?U)\S")


def is_json(payload: Column) -> Column:
    """Check whether the entire payload is a single valid JSON value.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the payload in an
    array, followed by a sentinel element, forces the parser to consume all of it.
    """
    digest = F.md5(payload)
    items = F.from_json(
        F.concat(F.lit("["), payload, F.lit(',"'), digest, F.lit('"]')),
        "array<string>",
        _STRICT_JSON,
    )
    return F.coalesce(F.get(items, 1) == digest, F.lit(False))


def record_texts(payload: Column) -> Column:
    """Return the payload's ``data`` array as strings, or null if the JSON is invalid or has no such array."""
    return F.when(
        is_json(payload), F.from_json(payload, BODY_SCHEMA, _STRICT_JSON)["data"]
    )


def parse_payload_records(payload: Column) -> Column:
    return F.transform(
        record_texts(payload),
        lambda text: F.from_json(text, RECORD_SCHEMA, _STRICT_JSON),
    )


def explode_records(responses: DataFrame) -> DataFrame:
    """Return one typed row per record, keyed by ``response_id`` and ``record_idx``. Supports streaming DataFrames."""
    exploded = responses.select(
        "response_id",
        F.posexplode(parse_payload_records(F.col("payload"))).alias(
            "record_idx", "record"
        ),
    )
    return exploded.select(
        "response_id",
        "record_idx",
        "record.state_name",
        "record.county_name",
        F.col("record.year").try_cast("int").alias("year"),
        "record.commodity_desc",
        "record.statisticcat_desc",
        "record.unit_desc",
        F.col("record.Value").alias("value_text"),
        parse_number(F.col("record.Value")).alias("value_number"),
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``outcome``: ``ok`` if the response contains a corn yield, otherwise the first failure reason."""

    def is_corn_yield(record: Column) -> Column:
        return F.array(*(record[field] for field in CORN_YIELD)) == F.lit(
            list(CORN_YIELD.values())
        )

    payload = F.col("payload")
    records = F.col("records")
    first_yield = F.get(F.filter(records, is_corn_yield), 0)
    outcome = (
        F.when(is_blank(payload), "no_body")
        .when(records.isNull() & ~is_json(payload), "malformed")
        .when(records.isNull() | (F.size(records) == 0), "no_data")
        .when(first_yield.isNull(), "no_corn_yield")
        .when(parse_number(first_yield["Value"]).isNull(), "unparseable")
        .otherwise("ok")
    )
    return (
        responses.withColumn("records", parse_payload_records(payload))
        .withColumn("outcome", outcome)
        .drop("records")
    )
