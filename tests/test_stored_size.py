"""Tests for Parquet compression of stored tables."""

import pyarrow.parquet as pq
import pytest

from acrewatch.session import session_settings
from acrewatch.sources.store import Store
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_compression_defaults_to_zstd_unless_session_overrides_codec(
    spark, tmp_path, settings, codec
):
    df = spark.range(0, 1000, 1, 1).selectExpr("id", "sin(id) AS ndvi")
    with session_settings(spark, settings):
        assert_same_rows(Store(spark, tmp_path).write("days", df), df, tolerance=0)
    (part_file,) = (tmp_path / "days.parquet").glob("*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(1).compression == codec
