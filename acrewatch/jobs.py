"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from acrewatch import streaming
from acrewatch.plans import (
    collection,
    exports,
    geography,
    harvest,
    imagery,
    ingest,
    modelling,
    seasons,
)

JOB_PACKAGES = (
    collection,
    ingest,
    geography,
    imagery,
    seasons,
    harvest,
    modelling,
    exports,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in JOB_PACKAGES for name in package.__all__
}
