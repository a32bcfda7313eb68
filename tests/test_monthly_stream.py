"""Test the state that the monthly report stream persists between batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from acrewatch.sources.inputs import site_table
from acrewatch.sources.store import Store
from acrewatch.streaming import sites
from tests.support import write_delivery, optical, radar, collect_sorted_rows, weather


def test_neighbouring_sites_share_stored_aggregates_without_losing_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sites, "_SUM_TABLES", 2)
    store = Store(spark, tmp_path / "store")
    job = sites.MonthlyReport(
        store, site_table(spark, [(10 + i / 1000, 50.0) for i in range(20)])
    )
    for ndvi, precip_mm in [(0.1, 1), (0.2, 2), (0.6, 6)]:
        feeds = {
            "optical_pixels": [optical("2020-07-01", ndvi)],
            "radar_pixels": [radar("2020-07-01")],
        }
        job.catch_up(
            write_delivery(
                tmp_path / "inbox",
                weather_cells=[weather("2020-07-01", mm=precip_mm)],
                **feeds
            )
        )
    assert (
        collect_sorted_rows(job.result(), "date", "ndvi", "precip_mm")
        == [("2020-07-01", 0.3, 3)] * 20
    )
    state_files = Path(store.root).glob("monthly_current_*.parquet/*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in state_files) == 3 * 3


def test_legacy_state_layout_raises_error(spark, tmp_path):
    (tmp_path / "monthly_current_scene_totals.parquet").mkdir()
    with pytest.raises(ValueError, match="earlier layout"):
        sites.MonthlyReport(Store(spark, tmp_path), site_table(spark, [(10.0, 50.0)]))
