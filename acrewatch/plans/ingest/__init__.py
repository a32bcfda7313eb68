"""Validation, type casting and auditing of the raw inputs."""

from acrewatch.plans.ingest.feeds import load_observations, scene_delivery_audit
from acrewatch.plans.ingest.places import load_boundaries, load_sites
from acrewatch.plans.ingest.reports import load_report_files, report_schema_audit
from acrewatch.plans.ingest.responses import load_yield_records, yield_request_audit
from acrewatch.plans.ingest.weather import merge_weather_revisions

__all__ = [
    "load_boundaries",
    "load_observations",
    "load_report_files",
    "load_sites",
    "load_yield_records",
    "merge_weather_revisions",
    "report_schema_audit",
    "scene_delivery_audit",
    "yield_request_audit",
]
