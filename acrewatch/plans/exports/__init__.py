"""CSV, JSON and display exports of the stored tables."""

from acrewatch.plans.exports.display import annual_display_table
from acrewatch.plans.exports.records import (
    annual_csv_export,
    annual_json_export,
    monthly_json_export,
)

__all__ = [
    "annual_csv_export",
    "annual_display_table",
    "annual_json_export",
    "monthly_json_export",
]
